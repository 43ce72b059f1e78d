-- Rounded-rank deciles of net fare per month of fare files.
WITH f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     y AS (SELECT CAST(regexp_extract(src_file, '_([0-9]+)[^_]*$', 1) AS INTEGER) AS file_month,
                  total_amount - tolls_amount AS y
           FROM f WHERE total_amount - tolls_amount IS NOT NULL),
     s AS (SELECT file_month, y, row_number() OVER (PARTITION BY file_month ORDER BY y) - 1 AS pos,
                  count(*) OVER (PARTITION BY file_month) AS n FROM y),
     d AS (SELECT CAST(range AS INTEGER) AS decile FROM range(11))
SELECT s.file_month, d.decile, s.y AS value
FROM d JOIN s ON s.pos = (d.decile * (s.n - 1) + 5) // 10

-- Eleven rounded-rank deciles of net fare: the value at 0-based position (d*(n-1)+5) div 10.
WITH f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     y AS (SELECT total_amount - tolls_amount AS y FROM f
           WHERE total_amount - tolls_amount IS NOT NULL),
     s AS (SELECT y, row_number() OVER (ORDER BY y) - 1 AS pos, count(*) OVER () AS n FROM y),
     d AS (SELECT CAST(range AS INTEGER) AS decile FROM range(11))
SELECT d.decile, s.y AS value
FROM d JOIN s ON s.pos = (d.decile * (s.n - 1) + 5) // 10

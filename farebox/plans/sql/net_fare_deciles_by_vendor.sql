-- Rounded-rank deciles of net fare per vendor code as stored (null is a group).
WITH f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     y AS (SELECT vendor_id, total_amount - tolls_amount AS y
           FROM f WHERE total_amount - tolls_amount IS NOT NULL),
     s AS (SELECT vendor_id, y, row_number() OVER (PARTITION BY vendor_id ORDER BY y) - 1 AS pos,
                  count(*) OVER (PARTITION BY vendor_id) AS n FROM y),
     d AS (SELECT CAST(range AS INTEGER) AS decile FROM range(11))
SELECT s.vendor_id, d.decile, s.y AS value
FROM d JOIN s ON s.pos = (d.decile * (s.n - 1) + 5) // 10

-- Rounded-rank deciles of net fare over trips joined to fares on the four-part key.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     y AS (SELECT f.total_amount - f.tolls_amount AS y
           FROM t JOIN f USING (medallion, hack_license, vendor_id, pickup_datetime)
           WHERE f.total_amount - f.tolls_amount IS NOT NULL),
     s AS (SELECT y, row_number() OVER (ORDER BY y) - 1 AS pos, count(*) OVER () AS n FROM y),
     d AS (SELECT CAST(range AS INTEGER) AS decile FROM range(11))
SELECT d.decile, s.y AS value
FROM d JOIN s ON s.pos = (d.decile * (s.n - 1) + 5) // 10

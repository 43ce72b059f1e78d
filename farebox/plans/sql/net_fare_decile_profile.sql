-- What the joined trips of each tenth of net fare look like; equal fares share a band.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     p AS (SELECT f.total_amount - f.tolls_amount AS y, t.trip_time_in_secs, t.trip_distance, f.tip_amount
           FROM t JOIN f USING (medallion, hack_license, vendor_id, pickup_datetime)
           WHERE f.total_amount - f.tolls_amount IS NOT NULL),
     s AS (SELECT y, row_number() OVER (ORDER BY y) - 1 AS pos, count(*) OVER () AS n FROM p),
     c AS (SELECT CAST(range AS INTEGER) AS decile, s.y AS cut
           FROM range(1, 11) JOIN s ON s.pos = (range * (s.n - 1) + 5) // 10),
     b AS (SELECT y, min(decile) AS band FROM (SELECT DISTINCT y FROM p) JOIN c ON y <= cut GROUP BY y)
SELECT band, count(*) AS n, min(y) AS lowest, max(y) AS highest, avg(trip_time_in_secs) AS mean_trip_time,
       avg(trip_distance) FILTER (NOT isnan(trip_distance)) AS mean_trip_distance, avg(tip_amount) AS mean_tip
FROM p JOIN b USING (y) GROUP BY band

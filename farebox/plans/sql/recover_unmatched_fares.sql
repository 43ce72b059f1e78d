-- All near matches between leftover trip and fare lines, kept where both sides have just one.
WITH r AS MATERIALIZED ({reconcile_trips_and_fares}),
     t AS (SELECT *, row_number() OVER () AS i FROM r WHERE status = 'trip_only'),
     f AS (SELECT *, row_number() OVER () AS j FROM r WHERE status = 'fare_only'),
     c AS (SELECT i, j, 'medallion' AS part FROM t JOIN f USING (hack_license, vendor_id, pickup_datetime)
           UNION ALL SELECT i, j, 'hack_license' FROM t JOIN f USING (medallion, vendor_id, pickup_datetime)
           UNION ALL SELECT i, j, 'vendor_id' FROM t JOIN f USING (medallion, hack_license, pickup_datetime)
           UNION ALL SELECT i, j, 'pickup_datetime' FROM t JOIN f USING (medallion, hack_license, vendor_id)
                     WHERE abs(epoch_us(t.pickup_datetime) - epoch_us(f.pickup_datetime)) <= 5000000),
     n AS (SELECT *, count(*) OVER (PARTITION BY i) AS ni, count(*) OVER (PARTITION BY j) AS nj FROM c),
     m AS (SELECT * FROM n WHERE ni = 1 AND nj = 1)
SELECT 'recovered' AS status, part AS wrong_part, t.trip_src_file, t.trip_line_no, f.fare_src_file, f.fare_line_no,
       t.trip_time_in_secs, f.net_fare
FROM m JOIN t USING (i) JOIN f USING (j)
UNION ALL SELECT CASE WHEN i IN (SELECT i FROM c) THEN 'ambiguous' ELSE 'unmatched' END, NULL, trip_src_file, trip_line_no,
       NULL, NULL, trip_time_in_secs, NULL FROM t WHERE i NOT IN (SELECT i FROM m)
UNION ALL SELECT CASE WHEN j IN (SELECT j FROM c) THEN 'ambiguous' ELSE 'unmatched' END, NULL, NULL, NULL,
       fare_src_file, fare_line_no, NULL, net_fare FROM f WHERE j NOT IN (SELECT j FROM m)

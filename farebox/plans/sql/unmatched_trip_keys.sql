-- Lines the inner join on the trip key drops, from either side.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare)
SELECT 'trip' AS side, src_file, line_no, medallion, hack_license, vendor_id, pickup_datetime FROM t
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.medallion = t.medallion AND f.hack_license = t.hack_license
                  AND f.vendor_id = t.vendor_id AND f.pickup_datetime = t.pickup_datetime)
UNION ALL
SELECT 'fare', src_file, line_no, medallion, hack_license, vendor_id, pickup_datetime FROM f
WHERE NOT EXISTS (SELECT 1 FROM t WHERE f.medallion = t.medallion AND f.hack_license = t.hack_license
                  AND f.vendor_id = t.vendor_id AND f.pickup_datetime = t.pickup_datetime)

-- Per position up to the shorter file: 1 if the trip keys differ.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     tp AS (SELECT *, replace(src_file, 'trip_data_', 'trip_') AS pair,
                   row_number() OVER (PARTITION BY src_file ORDER BY line_no) AS row_no FROM t),
     fp AS (SELECT *, replace(src_file, 'trip_fare_', 'trip_') AS pair,
                   row_number() OVER (PARTITION BY src_file ORDER BY line_no) AS row_no FROM f)
SELECT tp.src_file AS trip_src_file, tp.row_no, CAST(CASE WHEN tp.medallion IS NOT DISTINCT FROM fp.medallion AND tp.hack_license IS NOT DISTINCT FROM fp.hack_license
                 AND tp.vendor_id IS NOT DISTINCT FROM fp.vendor_id AND tp.pickup_datetime IS NOT DISTINCT FROM fp.pickup_datetime
            THEN 0 ELSE 1 END AS INTEGER) AS unequal
FROM tp JOIN fp USING (pair, row_no)

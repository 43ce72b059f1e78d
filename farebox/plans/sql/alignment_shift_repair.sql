-- Per file pair: fare positions matching the trip key at the same position, one later, one earlier.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     tp AS (SELECT *, replace(src_file, 'trip_data_', 'trip_') AS pair,
                   row_number() OVER (PARTITION BY src_file ORDER BY line_no) AS row_no FROM t),
     fp AS (SELECT *, replace(src_file, 'trip_fare_', 'trip_') AS pair,
                   row_number() OVER (PARTITION BY src_file ORDER BY line_no) AS row_no FROM f),
     files AS (SELECT DISTINCT pair, src_file AS trip_src_file FROM tp),
     m AS (SELECT fp.pair, fp.row_no, files.trip_src_file,
                  coalesce((SELECT tp.medallion IS NOT DISTINCT FROM fp.medallion AND tp.hack_license IS NOT DISTINCT FROM fp.hack_license
                                   AND tp.vendor_id IS NOT DISTINCT FROM fp.vendor_id AND tp.pickup_datetime IS NOT DISTINCT FROM fp.pickup_datetime
                            FROM tp WHERE tp.pair = fp.pair AND tp.row_no = fp.row_no), false) AS same,
                  coalesce((SELECT tp.medallion IS NOT DISTINCT FROM fp.medallion AND tp.hack_license IS NOT DISTINCT FROM fp.hack_license
                                   AND tp.vendor_id IS NOT DISTINCT FROM fp.vendor_id AND tp.pickup_datetime IS NOT DISTINCT FROM fp.pickup_datetime
                            FROM tp WHERE tp.pair = fp.pair AND tp.row_no = fp.row_no + 1), false) AS plus,
                  coalesce((SELECT tp.medallion IS NOT DISTINCT FROM fp.medallion AND tp.hack_license IS NOT DISTINCT FROM fp.hack_license
                                   AND tp.vendor_id IS NOT DISTINCT FROM fp.vendor_id AND tp.pickup_datetime IS NOT DISTINCT FROM fp.pickup_datetime
                            FROM tp WHERE tp.pair = fp.pair AND tp.row_no = fp.row_no - 1), false) AS minus
           FROM fp JOIN files USING (pair))
SELECT trip_src_file, count(*) AS fare_rows, count(*) FILTER (WHERE same) AS n_same,
       count(*) FILTER (WHERE plus) AS n_plus_one, count(*) FILTER (WHERE minus) AS n_minus_one,
       min(row_no) FILTER (WHERE plus AND NOT same) AS first_missing,
       min(row_no) FILTER (WHERE minus AND NOT same) AS first_stray
FROM m GROUP BY pair, trip_src_file

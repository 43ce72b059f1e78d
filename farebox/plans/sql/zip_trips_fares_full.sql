-- Line i of each trip file next to line i of its fare file, extras of either kept.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     tp AS (SELECT *, replace(src_file, 'trip_data_', 'trip_') AS pair,
                   row_number() OVER (PARTITION BY src_file ORDER BY line_no) AS row_no FROM t),
     fp AS (SELECT *, replace(src_file, 'trip_fare_', 'trip_') AS pair,
                   row_number() OVER (PARTITION BY src_file ORDER BY line_no) AS row_no FROM f)
SELECT coalesce(tp.pair, fp.pair) AS pair, coalesce(tp.row_no, fp.row_no) AS row_no,
       tp.line_no AS trip_line_no, fp.line_no AS fare_line_no, tp.medallion AS trip_medallion,
       fp.medallion AS fare_medallion, tp.trip_time_in_secs, fp.total_amount - fp.tolls_amount AS net_fare
FROM tp FULL JOIN fp USING (pair, row_no)

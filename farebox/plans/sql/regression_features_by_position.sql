-- Trip time of trip line i with surcharge and net fare of fare line i.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     tp AS (SELECT *, replace(src_file, 'trip_data_', 'trip_') AS pair,
                   row_number() OVER (PARTITION BY src_file ORDER BY line_no) AS row_no FROM t),
     fp AS (SELECT *, replace(src_file, 'trip_fare_', 'trip_') AS pair,
                   row_number() OVER (PARTITION BY src_file ORDER BY line_no) AS row_no FROM f)
SELECT tp.src_file AS trip_src_file, tp.row_no, tp.trip_time_in_secs AS trip_time, fp.surcharge,
       fp.total_amount - fp.tolls_amount AS net_fare
FROM tp JOIN fp USING (pair, row_no)

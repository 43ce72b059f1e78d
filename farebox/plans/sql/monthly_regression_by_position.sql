-- The line from position-paired files.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     tp AS (SELECT *, replace(src_file, 'trip_data_', 'trip_') AS pair,
                   row_number() OVER (PARTITION BY src_file ORDER BY line_no) AS row_no FROM t),
     fp AS (SELECT *, replace(src_file, 'trip_fare_', 'trip_') AS pair,
                   row_number() OVER (PARTITION BY src_file ORDER BY line_no) AS row_no FROM f),
     z AS (SELECT tp.trip_time_in_secs AS x, fp.total_amount - fp.tolls_amount AS y
           FROM tp JOIN fp USING (pair, row_no)
           WHERE tp.trip_time_in_secs IS NOT NULL AND fp.total_amount - fp.tolls_amount IS NOT NULL)
SELECT count(*) AS n, CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept FROM z

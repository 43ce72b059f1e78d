-- For each month, the line and the mean fare of all other months judged on that month's joined trips.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     p AS (SELECT CAST(regexp_extract(t.src_file, '_([0-9]+)[^_]*$', 1) AS INTEGER) AS file_month,
                  CAST(trip_time_in_secs AS DOUBLE) AS x, CAST(f.total_amount - f.tolls_amount AS DOUBLE) AS y
           FROM t JOIN f USING (medallion, hack_license, vendor_id, pickup_datetime)
           WHERE trip_time_in_secs IS NOT NULL AND f.total_amount - f.tolls_amount IS NOT NULL),
     m AS (SELECT file_month, count(*) AS n_test FROM p GROUP BY file_month),
     l AS (SELECT m.file_month, n_test, count(p.x) AS n_train, avg(p.y) AS mean,
                  CASE WHEN min(p.x) < max(p.x) THEN regr_slope(p.y, p.x) END AS slope,
                  CASE WHEN min(p.x) < max(p.x) THEN regr_intercept(p.y, p.x) END AS intercept
           FROM m LEFT JOIN p ON p.file_month <> m.file_month GROUP BY m.file_month, n_test)
SELECT file_month, n_train, n_test, slope, intercept, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse,
       sqrt(avg((y - mean) ** 2)) AS baseline_rmse
FROM p JOIN l USING (file_month) GROUP BY file_month, n_train, n_test, slope, intercept

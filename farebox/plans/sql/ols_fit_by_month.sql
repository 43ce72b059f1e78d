-- The line per month of the trip file.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     j AS (SELECT t.medallion, t.hack_license, t.vendor_id, t.pickup_datetime,
                  t.trip_time_in_secs, t.trip_distance, f.payment_type, f.fare_amount, f.surcharge,
                  f.tip_amount, f.tolls_amount, f.total_amount,
                  t.src_file AS trip_src_file, t.line_no AS trip_line_no,
                  f.src_file AS fare_src_file, f.line_no AS fare_line_no
           FROM t JOIN f ON t.medallion = f.medallion AND t.hack_license = f.hack_license
                        AND t.vendor_id = f.vendor_id AND t.pickup_datetime = f.pickup_datetime),
     r AS (SELECT *, trip_time_in_secs AS x, total_amount - tolls_amount AS y FROM j
           WHERE trip_time_in_secs IS NOT NULL AND total_amount - tolls_amount IS NOT NULL)
SELECT CAST(regexp_extract(trip_src_file, '_([0-9]+)[^_]*$', 1) AS INTEGER) AS file_month, count(*) AS n,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM r GROUP BY 1

-- Closed-form least squares of net fare on trip distance over the joined pairs.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     r AS (SELECT t.trip_distance AS x, CAST(f.total_amount - f.tolls_amount AS DOUBLE) AS y
           FROM t JOIN f ON t.medallion = f.medallion AND t.hack_license = f.hack_license
                        AND t.vendor_id = f.vendor_id AND t.pickup_datetime = f.pickup_datetime
           WHERE t.trip_distance IS NOT NULL AND f.total_amount - f.tolls_amount IS NOT NULL)
SELECT count(*) AS n, CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept FROM r

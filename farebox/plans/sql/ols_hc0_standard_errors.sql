-- HC0 standard errors of slope and intercept of net fare on trip time over the joined pairs.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     r AS (SELECT CAST(t.trip_time_in_secs AS DOUBLE) AS x, CAST(f.total_amount - f.tolls_amount AS DOUBLE) AS y
           FROM t JOIN f ON t.medallion = f.medallion AND t.hack_license = f.hack_license
                        AND t.vendor_id = f.vendor_id AND t.pickup_datetime = f.pickup_datetime
           WHERE t.trip_time_in_secs IS NOT NULL AND f.total_amount - f.tolls_amount IS NOT NULL),
     b AS (SELECT count(*) AS n, avg(x) AS mx, regr_slope(y, x) AS b1, regr_intercept(y, x) AS b0,
                  var_pop(x) * count(*) AS sxx FROM r),
     e AS (SELECT sum((x - mx) * (x - mx) * (y - b0 - b1 * x) * (y - b0 - b1 * x)) AS sdde,
                  sum((x - mx) * (y - b0 - b1 * x) * (y - b0 - b1 * x)) AS sde,
                  sum((y - b0 - b1 * x) * (y - b0 - b1 * x)) AS see
           FROM r, b)
SELECT 'slope' AS term, b1 AS estimate, sqrt(sdde / (sxx * sxx)) AS se FROM b, e
UNION ALL
SELECT 'intercept', b0, sqrt(see / (n * n) - 2 * mx * sde / (n * sxx) + mx * mx * sdde / (sxx * sxx)) FROM b, e

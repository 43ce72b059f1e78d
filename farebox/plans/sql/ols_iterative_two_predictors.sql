-- The closed-form solution that the iterative two-predictor fit must reach.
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
           WHERE trip_time_in_secs IS NOT NULL AND total_amount - tolls_amount IS NOT NULL),
     m AS (SELECT count(*) AS n, var_pop(x) AS s11, var_pop(surcharge) AS s22,
                  covar_pop(x, surcharge) AS s12, covar_pop(x, y) AS s1y, covar_pop(surcharge, y) AS s2y,
                  avg(x) AS m1, avg(surcharge) AS m2, avg(y) AS my
           FROM r WHERE surcharge IS NOT NULL),
     b AS (SELECT *, (s1y * s22 - s2y * s12) / (s11 * s22 - s12 * s12) AS b1,
                     (s2y * s11 - s1y * s12) / (s11 * s22 - s12 * s12) AS b2 FROM m
           WHERE n >= 3 AND s11 * s22 > 0 AND abs(s11 * s22 - s12 * s12) > 1e-12 * s11 * s22)
SELECT 'trip_time' AS term, b1 AS estimate FROM b
UNION ALL SELECT 'surcharge', b2 FROM b
UNION ALL SELECT 'intercept', my - b1 * m1 - b2 * m2 FROM b

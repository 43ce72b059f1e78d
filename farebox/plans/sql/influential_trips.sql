-- Prediction, residual, leverage and Cook's distance of every joined trip under the line over all of them.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     p AS (SELECT t.src_file AS trip_src_file, t.line_no AS trip_line_no, f.src_file AS fare_src_file,
                  f.line_no AS fare_line_no, trip_time_in_secs AS x, f.total_amount - f.tolls_amount AS y
           FROM t JOIN f USING (medallion, hack_license, vendor_id, pickup_datetime)
           WHERE trip_time_in_secs IS NOT NULL AND f.total_amount - f.tolls_amount IS NOT NULL),
     l AS (SELECT count(*) AS n, avg(x) AS mx, var_pop(x) * count(*) AS sxx,
                  CASE WHEN min(x) < max(x) THEN regr_slope(CAST(y AS DOUBLE), x) END AS slope,
                  CASE WHEN min(x) < max(x) THEN regr_intercept(CAST(y AS DOUBLE), x) END AS intercept FROM p),
     r AS (SELECT p.*, n, intercept + slope * x AS predicted, y - (intercept + slope * x) AS residual,
                  CASE WHEN slope IS NOT NULL THEN 1 / n + (x - mx) ** 2 / sxx END AS leverage FROM p, l),
     s AS (SELECT sum(residual ** 2) / nullif(greatest(max(n) - 2, 0), 0) AS s2 FROM r)
SELECT r.* EXCLUDE (n), residual ** 2 * leverage / (2 * s2 * (1 - leverage) ** 2) AS cooks_distance FROM r, s

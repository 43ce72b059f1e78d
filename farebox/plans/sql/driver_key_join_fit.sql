-- The line over the driver-key join, from its sums.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     j AS (SELECT t.medallion, t.hack_license, t.vendor_id,
                  t.src_file AS trip_src_file, t.line_no AS trip_line_no,
                  f.src_file AS fare_src_file, f.line_no AS fare_line_no,
                  t.trip_time_in_secs AS x, f.total_amount - f.tolls_amount AS y
           FROM t JOIN f ON t.medallion = f.medallion AND t.hack_license = f.hack_license
                        AND t.vendor_id = f.vendor_id),
     s AS (SELECT count(*) AS n, CAST(sum(CAST(x AS BIGINT)) AS DOUBLE) AS sx, CAST(sum(y) AS DOUBLE) AS sy,
                  CAST(sum(CAST(x AS BIGINT) * y) AS DOUBLE) AS sxy,
                  CAST(sum(CAST(x AS BIGINT) * CAST(x AS BIGINT)) AS DOUBLE) AS sxx
           FROM j WHERE x IS NOT NULL AND y IS NOT NULL),
     b AS (SELECT *, CASE WHEN n > 0 AND sxx - sx * sx / n <> 0
                          THEN (sxy - sx * sy / n) / (sxx - sx * sx / n) END AS slope FROM s)
SELECT n, slope, CASE WHEN slope IS NOT NULL THEN sy / n - slope * sx / n END AS intercept FROM b

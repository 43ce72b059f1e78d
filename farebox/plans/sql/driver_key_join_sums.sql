-- Regression sums over the driver-key join.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     j AS (SELECT t.medallion, t.hack_license, t.vendor_id,
                  t.src_file AS trip_src_file, t.line_no AS trip_line_no,
                  f.src_file AS fare_src_file, f.line_no AS fare_line_no,
                  t.trip_time_in_secs AS x, f.total_amount - f.tolls_amount AS y
           FROM t JOIN f ON t.medallion = f.medallion AND t.hack_license = f.hack_license
                        AND t.vendor_id = f.vendor_id)
SELECT count(*) AS n, CAST(coalesce(sum(CAST(x AS BIGINT)), 0) AS DECIMAL(38,0)) AS sx,
       CAST(coalesce(sum(y), 0) AS DECIMAL(38,2)) AS sy,
       CAST(coalesce(sum(CAST(x AS BIGINT) * y), 0) AS DECIMAL(38,2)) AS sxy,
       CAST(coalesce(sum(CAST(x AS BIGINT) * CAST(x AS BIGINT)), 0) AS DECIMAL(38,0)) AS sxx
FROM j WHERE x IS NOT NULL AND y IS NOT NULL

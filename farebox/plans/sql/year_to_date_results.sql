-- Deciles of net fare and the line of net fare on trip time over the files of all months up to each month.
WITH trips AS (
    SELECT DISTINCT medallion, hack_license, vendor_id, pickup_datetime, trip_time_in_secs AS x, src_file, line_no,
           CAST(regexp_extract(src_file, '_([0-9]+)[^_]*$', 1) AS INTEGER) AS m
    FROM trip_data
), fares AS (
    SELECT DISTINCT medallion, hack_license, vendor_id, pickup_datetime, total_amount - tolls_amount AS y, src_file, line_no,
           CAST(regexp_extract(src_file, '_([0-9]+)[^_]*$', 1) AS INTEGER) AS m
    FROM trip_fare
), months AS (
    SELECT m AS file_month FROM trips UNION SELECT m FROM fares
), ranked AS (
    SELECT file_month, y, row_number() OVER (PARTITION BY file_month ORDER BY y) - 1 AS p,
           count(*) OVER (PARTITION BY file_month) AS n
    FROM months JOIN fares ON m <= file_month WHERE y IS NOT NULL
), pairs AS (
    SELECT greatest(t.m, f.m) AS m, CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y
    FROM trips t JOIN fares f USING (medallion, hack_license, vendor_id, pickup_datetime)
    WHERE x IS NOT NULL AND y IS NOT NULL
), lines AS (
    SELECT file_month, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
           CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
    FROM months JOIN pairs ON m <= file_month GROUP BY file_month
), found AS (
    SELECT file_month, 'decile_' || d AS measure, CAST(y AS DOUBLE) AS value
    FROM ranked, range(11) AS deciles(d) WHERE p = (d * (n - 1) + 5) // 10
    UNION ALL SELECT file_month, 'slope', slope FROM lines
    UNION ALL SELECT file_month, 'intercept', intercept FROM lines
), measures AS (
    SELECT 'decile_' || d AS measure FROM range(11) AS deciles(d) UNION ALL SELECT 'slope' UNION ALL SELECT 'intercept'
)
SELECT file_month, measure, value
FROM months CROSS JOIN measures LEFT JOIN found USING (file_month, measure)

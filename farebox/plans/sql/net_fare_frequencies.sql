-- Count of each distinct net fare per month of fare files.
WITH f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare)
SELECT CAST(regexp_extract(src_file, '_([0-9]+)[^_]*$', 1) AS INTEGER) AS file_month,
       total_amount - tolls_amount AS value,
       count(*) AS freq
FROM f
WHERE total_amount - tolls_amount IS NOT NULL
GROUP BY 1, 2

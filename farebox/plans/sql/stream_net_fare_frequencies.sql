-- The streaming frequency table of net fare, final state.
WITH f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare)
SELECT total_amount - tolls_amount AS value, count(*) AS freq
FROM f WHERE total_amount - tolls_amount IS NOT NULL GROUP BY 1

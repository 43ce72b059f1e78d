-- Running count of net fares in ascending order of value.
WITH f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     v AS (SELECT total_amount - tolls_amount AS value, count(*) AS freq
           FROM f WHERE total_amount - tolls_amount IS NOT NULL GROUP BY 1)
SELECT value, freq,
       CAST(sum(freq) OVER (ORDER BY value ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cum_freq
FROM v

-- Cumulative-frequency deciles: the largest v with 10*cum(v) <= 10 + d*(n-1), null if none.
WITH f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     v AS (SELECT total_amount - tolls_amount AS value, count(*) AS freq FROM f
           WHERE total_amount - tolls_amount IS NOT NULL GROUP BY 1),
     c AS (SELECT value, sum(freq) OVER (ORDER BY value) AS cum, sum(freq) OVER () AS n FROM v),
     d AS (SELECT CAST(range AS INTEGER) AS decile FROM range(11))
SELECT d.decile,
       (SELECT max(value) FROM c WHERE 10 * c.cum <= 10 + d.decile * (c.n - 1)) AS value
FROM d
WHERE (SELECT count(*) FROM v) > 0

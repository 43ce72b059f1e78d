-- Deciles of the merged worker tables by the rounded-rank and cumulative-frequency rules.
WITH m AS (SELECT value, sum(freq) AS freq FROM freq_parts WHERE value IS NOT NULL
           GROUP BY value HAVING sum(freq) > 0),
     c AS (SELECT value, sum(freq) OVER (ORDER BY value) AS cum, sum(freq) OVER () AS n FROM m),
     d AS (SELECT CAST(range AS INTEGER) AS decile FROM range(11))
SELECT d.decile,
       (SELECT min(value) FROM c WHERE c.cum > (d.decile * (c.n - 1) + 5) // 10) AS value_rank,
       (SELECT max(value) FROM c WHERE 10 * c.cum <= 10 + d.decile * (c.n - 1)) AS value_cumfreq
FROM d
WHERE (SELECT count(*) FROM m) > 0

-- Partial frequency tables of the workers, added per value.
SELECT value, CAST(sum(freq) AS BIGINT) AS freq
FROM freq_parts
WHERE value IS NOT NULL
GROUP BY value

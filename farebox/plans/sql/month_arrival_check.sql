-- Cumulative shares of each month and of all months before it, at every value of either.
WITH f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare), t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     v AS (SELECT src_file, 'net_fare' AS measure, (total_amount - tolls_amount)::DOUBLE AS value FROM f
           UNION ALL SELECT src_file, 'trip_time_in_secs', trip_time_in_secs::DOUBLE FROM t
           UNION ALL SELECT src_file, 'trip_distance', trip_distance FROM t),
     m AS (SELECT regexp_extract(src_file, '_([0-9]+)[^_]*$', 1)::INT AS file_month, measure,
                  CASE WHEN isfinite(value) THEN value END AS value FROM v),
     k AS (SELECT file_month, measure, count(*) AS n_lines, count(*) - count(value) AS n_missing FROM m GROUP BY ALL),
     c AS (SELECT k.file_month, measure, value, count(*) FILTER (m.file_month = k.file_month) AS own,
                  count(*) FILTER (m.file_month < k.file_month) AS earlier
           FROM k JOIN m USING (measure) WHERE m.file_month <= k.file_month AND value IS NOT NULL GROUP BY ALL),
     s AS (SELECT file_month, measure, sum(own) OVER w / nullif(sum(own) OVER a, 0) - sum(earlier) OVER w / nullif(sum(earlier) OVER a, 0) AS gap
           FROM c WINDOW a AS (PARTITION BY file_month, measure), w AS (PARTITION BY file_month, measure ORDER BY value))
SELECT k.file_month, k.measure, n_lines, n_missing, max(abs(gap)) AS difference
FROM k LEFT JOIN s ON k.file_month = s.file_month AND k.measure = s.measure GROUP BY ALL

-- Rounded-rank deciles of trip time over all distinct trip lines.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     s AS (SELECT trip_time_in_secs AS y, row_number() OVER (ORDER BY trip_time_in_secs) - 1 AS pos,
                  count(*) OVER () AS n
           FROM t WHERE trip_time_in_secs IS NOT NULL),
     d AS (SELECT CAST(range AS INTEGER) AS decile FROM range(11))
SELECT d.decile, s.y AS value
FROM d JOIN s ON s.pos = (d.decile * (s.n - 1) + 5) // 10

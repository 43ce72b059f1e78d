-- The range of global row numbers of each trip file.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     c AS (SELECT src_file, CAST(regexp_extract(src_file, '_([0-9]+)[^_]*$', 1) AS INTEGER) AS file_month,
                  count(*) AS n_rows FROM t GROUP BY 1),
     o AS (SELECT *, CAST(sum(n_rows) OVER (ORDER BY regexp_extract(src_file, '^(.*)/[^/]*$', 1), file_month, src_file
                                         ROWS UNBOUNDED PRECEDING) AS BIGINT) AS hi FROM c)
SELECT src_file, file_month, n_rows, hi - n_rows AS lo, hi FROM o

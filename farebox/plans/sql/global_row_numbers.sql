-- Every trip line numbered within its file and across files in file order.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     c AS (SELECT src_file, CAST(regexp_extract(src_file, '_([0-9]+)[^_]*$', 1) AS INTEGER) AS file_month,
                  count(*) AS n_rows FROM t GROUP BY 1),
     o AS (SELECT *, CAST(sum(n_rows) OVER (ORDER BY regexp_extract(src_file, '^(.*)/[^/]*$', 1), file_month, src_file
                                         ROWS UNBOUNDED PRECEDING) AS BIGINT) AS hi FROM c)
SELECT t.src_file, t.line_no, row_number() OVER (PARTITION BY t.src_file ORDER BY t.line_no) AS row_no,
       o.hi - o.n_rows + row_number() OVER (PARTITION BY t.src_file ORDER BY t.line_no) AS global_row
FROM t JOIN o USING (src_file)

-- Trip time and net fare at every global row g with g mod 97 = 1.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     c AS (SELECT src_file, CAST(regexp_extract(src_file, '_([0-9]+)[^_]*$', 1) AS INTEGER) AS file_month,
                  count(*) AS n_rows FROM t GROUP BY 1),
     o AS (SELECT *, CAST(sum(n_rows) OVER (ORDER BY regexp_extract(src_file, '^(.*)/[^/]*$', 1), file_month, src_file
                                         ROWS UNBOUNDED PRECEDING) AS BIGINT) AS hi FROM c),
     tp AS (SELECT t.*, row_number() OVER (PARTITION BY t.src_file ORDER BY t.line_no) AS row_no,
                   o.hi - o.n_rows + row_number() OVER (PARTITION BY t.src_file ORDER BY t.line_no) AS global_row,
                   replace(t.src_file, 'trip_data_', 'trip_') AS pair
            FROM t JOIN o USING (src_file)),
     f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     fp AS (SELECT *, replace(src_file, 'trip_fare_', 'trip_') AS pair,
                   row_number() OVER (PARTITION BY src_file ORDER BY line_no) AS row_no FROM f)
SELECT tp.global_row, tp.src_file, tp.row_no, tp.trip_time_in_secs AS x,
       fp.total_amount - fp.tolls_amount AS y
FROM tp LEFT JOIN fp USING (pair, row_no) WHERE tp.global_row % 97 = 1

-- Per trip file: lines whose pickup month is not the file's month, plus a total row.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data)
SELECT src_file, count(*) AS n_lines, count(*) FILTER (WHERE pickup_datetime IS NULL) AS n_null_pickup,
       count(*) FILTER (WHERE month(pickup_datetime)
                        <> CAST(regexp_extract(src_file, '_([0-9]+)[^_]*$', 1) AS INTEGER)) AS n_late
FROM t GROUP BY ROLLUP (src_file)

-- Distinct lines per trip file and fare file, plus a total row per kind.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) src_file FROM trip_data),
     f AS (SELECT DISTINCT ON (src_file, line_no) src_file FROM trip_fare),
     a AS (SELECT 'trip' AS kind, src_file FROM t UNION ALL SELECT 'fare', src_file FROM f)
SELECT kind, src_file, CAST(regexp_extract(src_file, '_([0-9]+)[^_]*$', 1) AS INTEGER) AS file_month,
       count(*) AS n_rows
FROM a GROUP BY kind, src_file
UNION ALL
SELECT kind, NULL, NULL, count(*) FROM a GROUP BY kind

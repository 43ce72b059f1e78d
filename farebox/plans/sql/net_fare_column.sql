-- Net fare of every distinct fare line.
WITH f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare)
SELECT src_file, CAST(regexp_extract(src_file, '_([0-9]+)[^_]*$', 1) AS INTEGER) AS file_month, line_no,
       total_amount - tolls_amount AS net_fare FROM f

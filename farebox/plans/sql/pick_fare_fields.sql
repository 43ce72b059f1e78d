-- Fields 1 and 5 and the last two fields of every raw fare line, as text.
WITH l AS (SELECT DISTINCT ON (src_file, line_no) * FROM fare_lines),
     p AS (SELECT src_file, line_no,
                  list_transform(string_split(regexp_replace(line, '\r+$', ''), ','),
                                 lambda x: regexp_replace(x, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) AS f
           FROM l)
SELECT src_file, line_no, CAST(len(f) AS INTEGER) AS n_fields, f[1] AS medallion,
       f[5] AS payment_type, f[-2] AS tolls_text, f[-1] AS total_text
FROM p

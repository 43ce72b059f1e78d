-- Net fare per raw fare line; null where the last two fields are not numbers.
WITH l AS (SELECT DISTINCT ON (src_file, line_no) * FROM fare_lines),
     p AS (SELECT src_file, line_no,
                  list_transform(string_split(regexp_replace(line, '\r+$', ''), ','),
                                 lambda x: regexp_replace(x, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) AS f
           FROM l),
     n AS (SELECT src_file, line_no,
                  CASE WHEN len(f) >= 1 AND regexp_full_match(f[-1], '[+-]?[0-9]{1,8}(\.[0-9]{0,2})?')
                       THEN CAST(f[-1] AS DECIMAL(10,2)) END AS total,
                  CASE WHEN len(f) >= 2 AND regexp_full_match(f[-2], '[+-]?[0-9]{1,8}(\.[0-9]{0,2})?')
                       THEN CAST(f[-2] AS DECIMAL(10,2)) END AS tolls
           FROM p)
SELECT src_file, line_no, CAST(total - tolls AS DECIMAL(12,2)) AS net_fare FROM n

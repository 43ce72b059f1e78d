-- Least-squares line from the summed N, X, Y, XY and X2 records.
WITH l AS (SELECT DISTINCT ON (src_file, line_no) * FROM term_lines),
     k AS (SELECT substr(line, 1, strpos(line, chr(9)) - 1) AS key,
                  regexp_replace(substr(line, strpos(line, chr(9)) + 1), '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS v
           FROM l WHERE strpos(line, chr(9)) > 0),
     s AS (SELECT sum(CAST(v AS DOUBLE)) FILTER (WHERE key = 'N') AS n,
                  sum(CAST(v AS DOUBLE)) FILTER (WHERE key = 'X') AS sx,
                  sum(CAST(v AS DOUBLE)) FILTER (WHERE key = 'Y') AS sy,
                  sum(CAST(v AS DOUBLE)) FILTER (WHERE key = 'XY') AS sxy,
                  sum(CAST(v AS DOUBLE)) FILTER (WHERE key = 'X2') AS sxx
           FROM k WHERE regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')),
     b AS (SELECT *, CASE WHEN n > 0 AND sxx - sx * sx / n <> 0
                          THEN (sxy - sx * sy / n) / (sxx - sx * sx / n) END AS slope FROM s)
SELECT n, slope, sy / n - slope * sx / n AS intercept FROM b

-- Sum and count of the numeric values of the regression records per key.
WITH l AS (SELECT DISTINCT ON (src_file, line_no) * FROM term_lines),
     k AS (SELECT substr(line, 1, strpos(line, chr(9)) - 1) AS key,
                  regexp_replace(substr(line, strpos(line, chr(9)) + 1), '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS v
           FROM l WHERE strpos(line, chr(9)) > 0)
SELECT key, sum(CAST(v AS DOUBLE)) AS total, count(*) AS n_values
FROM k WHERE regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
GROUP BY key

-- Per raw fare file: lines, headers, clean parses and failures, plus a total row.
WITH l AS (SELECT DISTINCT ON (src_file, line_no) * FROM fare_lines),
     p AS (SELECT src_file, line_no,
                  list_transform(string_split(regexp_replace(regexp_replace(line, '\r+$', ''), '^\x{FEFF}', ''), ','),
                                 lambda x: regexp_replace(x, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) AS f
           FROM l),
     s AS (SELECT src_file,
                  CASE WHEN f[1] = 'medallion' THEN 'header'
                       WHEN len(f) = 11
                            AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                            AND TRY_CAST(f[4] AS TIMESTAMP) IS NOT NULL
                            AND list_bool_and(list_transform(f[6:11],
                                lambda a: a = '' OR a = '\N' OR regexp_full_match(a, '[+-]?[0-9]{1,8}(\.[0-9]{0,2})?')))
                       THEN 'ok' ELSE 'bad' END AS status
           FROM p)
SELECT src_file, count(*) AS n_lines, count(*) FILTER (WHERE status = 'header') AS n_header,
       count(*) FILTER (WHERE status = 'ok') AS n_ok, count(*) FILTER (WHERE status = 'bad') AS n_bad
FROM s GROUP BY ROLLUP (src_file)

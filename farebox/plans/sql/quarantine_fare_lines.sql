-- Status and typed fields of every raw fare line.
WITH l AS (SELECT DISTINCT ON (src_file, line_no) * FROM fare_lines),
     p AS (SELECT src_file, line_no, line,
                  list_transform(string_split(regexp_replace(regexp_replace(line, '\r+$', ''), '^\x{FEFF}', ''), ','),
                                 lambda x: regexp_replace(x, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) AS f
           FROM l),
     c AS (SELECT *,
                  CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN TRY_CAST(f[4] AS TIMESTAMP) END AS pickup,
                  list_bool_and(list_transform(f[6:11],
                      lambda a: a = '' OR a = '\N' OR regexp_full_match(a, '[+-]?[0-9]{1,8}(\.[0-9]{0,2})?'))) AS amounts_ok
           FROM p),
     s AS (SELECT *, CASE WHEN f[1] = 'medallion' THEN 'header'
                          WHEN len(f) = 11 AND pickup IS NOT NULL AND amounts_ok THEN 'ok'
                          ELSE 'bad' END AS status
           FROM c)
SELECT src_file, line_no, status, line,
       CASE WHEN status = 'ok' THEN f[1] END AS medallion,
       CASE WHEN status = 'ok' THEN f[2] END AS hack_license,
       CASE WHEN status = 'ok' THEN f[3] END AS vendor_id,
       CASE WHEN status = 'ok' THEN pickup END AS pickup_datetime,
       CASE WHEN status = 'ok' THEN f[5] END AS payment_type,
       CASE WHEN status = 'ok' AND f[6] NOT IN ('', '\N') THEN CAST(f[6] AS DECIMAL(10,2)) END AS fare_amount,
       CASE WHEN status = 'ok' AND f[7] NOT IN ('', '\N') THEN CAST(f[7] AS DECIMAL(10,2)) END AS surcharge,
       CASE WHEN status = 'ok' AND f[8] NOT IN ('', '\N') THEN CAST(f[8] AS DECIMAL(10,2)) END AS mta_tax,
       CASE WHEN status = 'ok' AND f[9] NOT IN ('', '\N') THEN CAST(f[9] AS DECIMAL(10,2)) END AS tip_amount,
       CASE WHEN status = 'ok' AND f[10] NOT IN ('', '\N') THEN CAST(f[10] AS DECIMAL(10,2)) END AS tolls_amount,
       CASE WHEN status = 'ok' AND f[11] NOT IN ('', '\N') THEN CAST(f[11] AS DECIMAL(10,2)) END AS total_amount
FROM s

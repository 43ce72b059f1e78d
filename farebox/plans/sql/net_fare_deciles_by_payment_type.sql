-- Rounded-rank deciles of net fare per payment type (trimmed, upper-cased; null is a group).
WITH f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     y AS (SELECT upper(regexp_replace(payment_type, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'))
                      AS payment_type,
                  total_amount - tolls_amount AS y
           FROM f WHERE total_amount - tolls_amount IS NOT NULL),
     s AS (SELECT payment_type, y,
                  row_number() OVER (PARTITION BY payment_type ORDER BY y) - 1 AS pos,
                  count(*) OVER (PARTITION BY payment_type) AS n FROM y),
     d AS (SELECT CAST(range AS INTEGER) AS decile FROM range(11))
SELECT s.payment_type, d.decile, s.y AS value
FROM d JOIN s ON s.pos = (d.decile * (s.n - 1) + 5) // 10

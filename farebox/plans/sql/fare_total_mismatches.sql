-- Per fare file: lines whose total differs from the sum of its parts, plus a total row.
WITH f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     g AS (SELECT src_file,
                  fare_amount IS NOT NULL AND surcharge IS NOT NULL AND mta_tax IS NOT NULL
                  AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL AS complete,
                  abs(total_amount - (fare_amount + surcharge + mta_tax + tip_amount + tolls_amount)) AS gap
           FROM f)
SELECT src_file, count(*) AS n_lines, count(*) FILTER (WHERE NOT complete) AS n_incomplete,
       count(*) FILTER (WHERE complete AND gap > 0) AS n_mismatch,
       CAST(max(gap) FILTER (WHERE complete AND gap > 0) AS DECIMAL(12,2)) AS max_abs_gap
FROM g GROUP BY ROLLUP (src_file)

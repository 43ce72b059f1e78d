-- Per file pair: lengths, disagreeing positions, the first of them, and the verdict.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     tp AS (SELECT *, replace(src_file, 'trip_data_', 'trip_') AS pair,
                   row_number() OVER (PARTITION BY src_file ORDER BY line_no) AS row_no FROM t),
     fp AS (SELECT *, replace(src_file, 'trip_fare_', 'trip_') AS pair,
                   row_number() OVER (PARTITION BY src_file ORDER BY line_no) AS row_no FROM f),
     z AS (SELECT pair, row_no, CASE WHEN tp.medallion IS NOT DISTINCT FROM fp.medallion AND tp.hack_license IS NOT DISTINCT FROM fp.hack_license
                 AND tp.vendor_id IS NOT DISTINCT FROM fp.vendor_id AND tp.pickup_datetime IS NOT DISTINCT FROM fp.pickup_datetime
            THEN 0 ELSE 1 END AS u FROM tp JOIN fp USING (pair, row_no)),
     tl AS (SELECT pair, src_file, count(*) AS trip_rows FROM tp GROUP BY 1, 2),
     fl AS (SELECT pair, count(*) AS fare_rows FROM fp GROUP BY 1),
     zu AS (SELECT pair, sum(u) AS n_unequal, min(row_no) FILTER (WHERE u = 1) AS first_unequal FROM z GROUP BY 1)
SELECT tl.src_file AS trip_src_file, trip_rows, fare_rows, least(trip_rows, fare_rows) AS n_compared,
       CAST(coalesce(n_unequal, 0) AS BIGINT) AS n_unequal, first_unequal,
       coalesce(n_unequal, 0) = 0 AND trip_rows = fare_rows AS aligned
FROM tl JOIN fl USING (pair) LEFT JOIN zu USING (pair)

-- The 1000 smallest net fares, ties as separate positions.
WITH f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     y AS (SELECT total_amount - tolls_amount AS value FROM f
           WHERE total_amount - tolls_amount IS NOT NULL),
     r AS (SELECT CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position, value FROM y)
SELECT position, value FROM r WHERE position <= 1000

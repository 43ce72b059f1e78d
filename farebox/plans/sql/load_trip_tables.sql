-- The loaded fare table: every distinct fare line with its month.
SELECT DISTINCT ON (src_file, line_no) medallion, hack_license, vendor_id, pickup_datetime, payment_type,
       fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount, src_file, line_no,
       CAST(regexp_extract(src_file, '_([0-9]+)[^_]*$', 1) AS INTEGER) AS file_month
FROM trip_fare

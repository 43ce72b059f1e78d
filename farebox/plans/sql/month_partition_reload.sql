-- The month-partitioned trip table after reloading every month.
SELECT DISTINCT ON (src_file, line_no) src_file, line_no,
       CAST(regexp_extract(src_file, '_([0-9]+)[^_]*$', 1) AS INTEGER) AS file_month,
       medallion, hack_license, vendor_id, pickup_datetime, trip_time_in_secs
FROM trip_data

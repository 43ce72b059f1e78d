-- Labelled points parsed back from the export: pairs with all three numbers present.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     f AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_fare),
     j AS (SELECT t.medallion, t.hack_license, t.vendor_id, t.pickup_datetime,
                  t.trip_time_in_secs, t.trip_distance, f.payment_type, f.fare_amount, f.surcharge,
                  f.tip_amount, f.tolls_amount, f.total_amount,
                  t.src_file AS trip_src_file, t.line_no AS trip_line_no,
                  f.src_file AS fare_src_file, f.line_no AS fare_line_no
           FROM t JOIN f ON t.medallion = f.medallion AND t.hack_license = f.hack_license
                        AND t.vendor_id = f.vendor_id AND t.pickup_datetime = f.pickup_datetime)
SELECT total_amount - tolls_amount AS label, CAST(trip_time_in_secs AS DOUBLE) AS x FROM j
WHERE trip_time_in_secs IS NOT NULL AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL

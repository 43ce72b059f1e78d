-- Trip lines and fare lines of a cleaned key paired in file order, with the leftovers of both sides.
WITH t AS (SELECT DISTINCT ON (src_file, line_no)
             translate(trim(medallion, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS medallion,
             translate(trim(hack_license, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS hack_license,
             translate(trim(vendor_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS vendor_id,
             pickup_datetime, trip_time_in_secs, src_file, line_no
           FROM trip_data),
     f AS (SELECT DISTINCT ON (src_file, line_no)
             translate(trim(medallion, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS medallion,
             translate(trim(hack_license, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS hack_license,
             translate(trim(vendor_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS vendor_id,
             pickup_datetime, total_amount - tolls_amount AS net_fare, src_file, line_no
           FROM trip_fare),
     tn AS (SELECT *, row_number() OVER (PARTITION BY medallion, hack_license, vendor_id, pickup_datetime ORDER BY src_file, line_no) AS turn FROM t),
     fn AS (SELECT *, row_number() OVER (PARTITION BY medallion, hack_license, vendor_id, pickup_datetime ORDER BY src_file, line_no) AS turn FROM f)
SELECT CASE WHEN fn.src_file IS NULL THEN 'trip_only' WHEN tn.src_file IS NULL THEN 'fare_only' ELSE 'paired' END AS status,
       tn.src_file AS trip_src_file, tn.line_no AS trip_line_no, fn.src_file AS fare_src_file, fn.line_no AS fare_line_no,
       coalesce(tn.medallion, fn.medallion) AS medallion, coalesce(tn.hack_license, fn.hack_license) AS hack_license,
       coalesce(tn.vendor_id, fn.vendor_id) AS vendor_id, coalesce(tn.pickup_datetime, fn.pickup_datetime) AS pickup_datetime,
       tn.trip_time_in_secs, fn.net_fare
FROM tn FULL JOIN fn ON tn.medallion = fn.medallion AND tn.hack_license = fn.hack_license
  AND tn.vendor_id = fn.vendor_id AND tn.pickup_datetime = fn.pickup_datetime AND tn.turn = fn.turn

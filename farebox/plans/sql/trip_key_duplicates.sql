-- Trip keys held by two or more distinct trip lines.
WITH t AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data)
SELECT medallion, hack_license, vendor_id, pickup_datetime, count(*) AS n_lines FROM t
WHERE medallion IS NOT NULL AND hack_license IS NOT NULL AND vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2

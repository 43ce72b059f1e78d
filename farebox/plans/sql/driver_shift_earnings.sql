-- Trips of a driver joined into shifts wherever no pause exceeds six hours.
WITH d AS (SELECT DISTINCT ON (src_file, line_no) src_file, line_no, dropoff_datetime FROM trip_data),
     t AS (SELECT hack_license, medallion, pickup_datetime AS p, greatest(pickup_datetime, dropoff_datetime) AS e, net_fare,
                  row_number() OVER (ORDER BY pickup_datetime, trip_src_file, trip_line_no) AS i
           FROM ({reconcile_trips_and_fares}) r JOIN d ON src_file = trip_src_file AND line_no = trip_line_no
           WHERE hack_license IS NOT NULL AND pickup_datetime IS NOT NULL),
     b AS (SELECT *, max(e) OVER (PARTITION BY hack_license ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy FROM t),
     s AS (SELECT *, sum(CASE WHEN p <= busy + INTERVAL 6 HOUR THEN 0 ELSE 1 END) OVER (PARTITION BY hack_license ORDER BY i) AS shift,
                  greatest(0, epoch_us(e) - greatest(epoch_us(p), epoch_us(busy))) / 1e6 AS secs FROM b)
SELECT hack_license, min(p) AS shift_start, max(e) AS shift_end, count(*) AS n_trips, count(DISTINCT medallion) AS n_cabs,
       sum(secs) AS occupied_secs, (epoch_us(max(e)) - epoch_us(min(p))) / 1e6 - sum(secs) AS idle_secs, sum(net_fare) AS net_fare
FROM s GROUP BY hack_license, shift

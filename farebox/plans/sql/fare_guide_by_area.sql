-- Deciles 1, 5 and 9 (rounded rank) of the fares between each two areas, from sorted lists.
WITH d AS (SELECT DISTINCT ON (src_file, line_no) * FROM trip_data),
     p AS (SELECT floor((pickup_longitude + 1e-9) * 100)::INT AS pickup_lon, floor((pickup_latitude + 1e-9) * 100)::INT AS pickup_lat,
                  floor((dropoff_longitude + 1e-9) * 100)::INT AS dropoff_lon, floor((dropoff_latitude + 1e-9) * 100)::INT AS dropoff_lat,
                  r.net_fare, r.trip_time_in_secs
           FROM ({reconcile_trips_and_fares}) r JOIN d ON src_file = trip_src_file AND line_no = trip_line_no
           WHERE status = 'paired' AND net_fare IS NOT NULL
             AND abs(pickup_longitude) BETWEEN 1e-300 AND 180 AND abs(pickup_latitude) BETWEEN 1e-300 AND 90
             AND abs(dropoff_longitude) BETWEEN 1e-300 AND 180 AND abs(dropoff_latitude) BETWEEN 1e-300 AND 90),
     g AS (SELECT pickup_lon, pickup_lat, dropoff_lon, dropoff_lat, count(*) AS n, list_sort(list(net_fare)) AS y,
                  list_sort(list(trip_time_in_secs) FILTER (trip_time_in_secs IS NOT NULL)) AS x FROM p GROUP BY ALL)
SELECT pickup_lon, pickup_lat, dropoff_lon, dropoff_lat, n, y[(2 * (n - 1) + 10) // 20 + 1] AS low_fare,
       y[(10 * (n - 1) + 10) // 20 + 1] AS usual_fare, y[(18 * (n - 1) + 10) // 20 + 1] AS high_fare,
       x[(10 * (len(x) - 1) + 10) // 20 + 1] AS usual_time FROM g

-- Every trip compared with all others of the same cab or driver id.
WITH c AS (SELECT upper(trim(medallion, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS medallion,
                  upper(trim(hack_license, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS hack_license,
                  upper(trim(vendor_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS vendor_id,
                  pickup_datetime AS p, dropoff_datetime AS e FROM trip_data WHERE dropoff_datetime > pickup_datetime),
     t AS (SELECT medallion, hack_license, p, max(e) AS e, row_number() OVER () AS i FROM c GROUP BY medallion, hack_license, vendor_id, p),
     k AS (SELECT 'medallion' AS id_kind, medallion AS id, p, e, i FROM t WHERE medallion IS NOT NULL
           UNION ALL SELECT 'hack_license', hack_license, p, e, i FROM t WHERE hack_license IS NOT NULL),
     n AS (SELECT a.id_kind, a.id, a.i, count(*) FILTER (b.p <= a.p) AS at_pickup, count(*) AS met
           FROM k a JOIN k b ON a.id_kind = b.id_kind AND a.id = b.id AND b.p < a.e AND b.e > a.p GROUP BY ALL)
SELECT id_kind, id, count(*) AS n_trips, count(*) FILTER (met > 1) AS n_overlapping, max(at_pickup) AS max_at_once
FROM n GROUP BY id_kind, id

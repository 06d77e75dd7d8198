SELECT received_at::DATE AS received_date, count(*) AS trip_rows,
       count(*) - count(pickup_datetime) AS no_time_rows,
       count(*) - count(trips.zone_id) AS no_zone_rows,
       count(trips.zone_id) - count(pickup_zones.zone_id) AS unknown_zone_rows,
       count(*) FILTER (received_at > pickup_datetime + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (store_and_fwd_flag SIMILAR TO ' *[Yy] *') AS held_rows,
       count(*) FILTER (nth > 1) AS resent_rows
FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at) AS nth FROM taxi_trips) trips
LEFT JOIN pickup_zones ON trips.zone_id = pickup_zones.zone_id
GROUP BY 1

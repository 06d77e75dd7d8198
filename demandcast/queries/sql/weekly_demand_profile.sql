SELECT zone_id, (dayofweek(pickup_date) + 1)::INT AS pickup_dw, hour(pickup_datetime)::INT AS pickup_hour,
       count(*) AS n_hours, avg(pickups) AS mean_pickups, median(pickups) AS median_pickups, max(pickups) AS max_pickups
FROM ({{zone_series}})
GROUP BY ALL

SELECT slot AS pickup_datetime, count(*) FILTER (received_at < slot + INTERVAL 3 HOUR) AS on_time_pickups,
       count(*) - on_time_pickups AS late_pickups
FROM ({{timed_trips}})
GROUP BY slot

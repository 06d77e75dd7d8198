SELECT slot AS pickup_datetime, slot::DATE AS pickup_date, count(*) AS pickups
FROM ({{timed_trips}})
GROUP BY ALL

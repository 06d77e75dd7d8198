SELECT series.zone_id, pickup_datetime,
       count(*) FILTER (slot = pickup_datetime - INTERVAL 0 HOUR AND known_from <= pickup_datetime) AS known_lag_0,
       count(*) FILTER (slot = pickup_datetime - INTERVAL 1 HOUR AND known_from <= pickup_datetime) AS known_lag_1,
       count(*) FILTER (slot = pickup_datetime - INTERVAL 2 HOUR AND known_from <= pickup_datetime) AS known_lag_2,
       count(*) FILTER (slot = pickup_datetime - INTERVAL 3 HOUR AND known_from <= pickup_datetime) AS known_lag_3,
       count(*) FILTER (slot = pickup_datetime - INTERVAL 4 HOUR AND known_from <= pickup_datetime) AS known_lag_4,
       count(*) FILTER (slot = pickup_datetime - INTERVAL 5 HOUR AND known_from <= pickup_datetime) AS known_lag_5,
       count(*) FILTER (slot = pickup_datetime - INTERVAL 6 HOUR AND known_from <= pickup_datetime) AS known_lag_6,
       count(*) FILTER (slot = pickup_datetime - INTERVAL 7 HOUR AND known_from <= pickup_datetime) AS known_lag_7,
       counted AS final_pickups
FROM ({{zone_series}}) series
LEFT JOIN (
    SELECT *, date_trunc('hour', received_at) AS known_from, slot + to_hours(unnest(range(8))) AS seen_from
    FROM ({{zoned_trips}})
) seen ON seen.zone_id = series.zone_id AND seen_from = pickup_datetime
GROUP BY series.zone_id, pickup_datetime, counted

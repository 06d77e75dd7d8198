WITH trips AS ({{zoned_trips}})
SELECT * EXCLUDE (pickup_date, target_pickup_datetime, target_pickups)
FROM ({{labelled_lags}})
WHERE pickup_datetime = (SELECT max(slot) FROM trips)

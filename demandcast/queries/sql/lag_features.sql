WITH trips AS ({{timed_trips}})
SELECT * EXCLUDE (zone_id, target_pickups) FROM ({{labelled_lags}})

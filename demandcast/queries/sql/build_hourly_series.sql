WITH trips AS ({{timed_trips}})
SELECT * EXCLUDE (zone_id, counted_pickups) FROM ({{series_with_targets}})

WITH trips AS ({{zoned_trips}})
SELECT * FROM ({{series_with_targets}})

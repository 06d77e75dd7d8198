-- The repaired series of every zone.
WITH trips AS ({{zoned_trips}})
SELECT * FROM ({{repaired_series}})

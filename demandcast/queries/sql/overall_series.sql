-- The repaired series of all trips.
WITH trips AS ({{timed_trips}})
SELECT * FROM ({{repaired_series}})

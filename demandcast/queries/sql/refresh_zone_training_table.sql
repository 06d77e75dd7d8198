WITH earlier AS (
    WITH trips AS (SELECT * FROM ({{zoned_trips}}) WHERE received_at < TIMESTAMP '2013-03-25')
    SELECT * FROM ({{numbered_zone_rows}})
), changed AS (
    SELECT * FROM ({{zone_training_table}}) EXCEPT SELECT * FROM earlier
)
SELECT changed.*, if(earlier.id IS NULL, 'inserted', 'updated') AS change_type
FROM changed LEFT JOIN earlier USING (zone_id, pickup_datetime)

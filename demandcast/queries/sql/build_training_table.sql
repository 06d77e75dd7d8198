WITH trips AS ({{timed_trips}})
SELECT row_number() OVER (ORDER BY pickup_datetime) AS id, * EXCLUDE (zone_id)
FROM (SELECT * FROM ({{labelled_lags}}) QUALIFY dense_rank() OVER (ORDER BY pickup_date) > 7)

-- The true numbers that approx_distinct_trips_and_cabs estimates.
SELECT period_type, period_start, count(*) AS trip_rows,
       count(DISTINCT trip_id) AS distinct_trips, count(DISTINCT cab_id) AS distinct_cabs
FROM (
    SELECT *, unnest(['day', 'week']) AS period_type,
           pickup_datetime::DATE - unnest([0, dayofweek(pickup_datetime)::INT]) AS period_start
    FROM taxi_trips
    WHERE pickup_datetime IS NOT NULL
)
GROUP BY ALL

WITH counts AS ({{hourly_pickup_counts}}),
clock AS (
    SELECT unnest(range(min(pickup_date)::TIMESTAMP, max(pickup_date) + INTERVAL 1 DAY, INTERVAL 1 HOUR))
           AS pickup_datetime
    FROM counts
), bordered AS (
    SELECT pickup_datetime, pickups AS counted,
           count(pickups) OVER (ORDER BY pickup_datetime) AS run,
           last_value(pickups IGNORE NULLS) OVER (ORDER BY pickup_datetime) AS a,
           last_value(pickups IGNORE NULLS) OVER (ORDER BY pickup_datetime DESC) AS b
    FROM clock LEFT JOIN counts USING (pickup_datetime)
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY run, counted) AS n,
           row_number() OVER (PARTITION BY run, counted ORDER BY pickup_datetime) AS i
    FROM bordered
)
SELECT pickup_datetime, coalesce(counted, 0) AS counted_pickups, if(counted IS NULL, n, 0) AS gap_hours,
       coalesce(counted, if(n <= 24, (a * (n + 1 - i) + b * i) // (n + 1), 0), 0) AS pickups
FROM runs

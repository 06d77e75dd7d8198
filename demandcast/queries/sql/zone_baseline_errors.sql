WITH series AS ({{zone_series}}),
errors AS (
    SELECT a.zone_id, lookback_hours,
           if(count(b.pickups) OVER (PARTITION BY a.zone_id, a.pickup_datetime) = 3, b.pickups - a.pickups, NULL) AS e
    FROM (SELECT *, unnest([5, 24, 168]) AS lookback_hours FROM series) a
    LEFT JOIN series b ON a.zone_id = b.zone_id AND b.pickup_datetime = a.pickup_datetime - to_hours(lookback_hours)
)
SELECT zone_id, lookback_hours, count(e) AS n_hours, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM errors
GROUP BY ALL

WITH series AS (
    SELECT zone_id, pickups, row_number() OVER (PARTITION BY zone_id ORDER BY pickup_datetime) AS place
    FROM ({{zone_series}})
), lagged AS (
    SELECT *, unnest(range(1, 25) || [168])::INT AS lag_rows FROM series
)
SELECT a.zone_id, lag_rows, count(b.pickups) AS n_pairs, nullif(corr(a.pickups, b.pickups), 'NaN') AS correlation
FROM lagged a LEFT JOIN series b ON a.zone_id = b.zone_id AND a.place - lag_rows = b.place
GROUP BY ALL

WITH checked AS (
    SELECT split, id, market_id,
           target_pickup_hour IS DISTINCT FROM hour(target) AS bad_hour,
           target_pickup_dw IS DISTINCT FROM dayofweek(target) + 1 AS bad_weekday,
           list_count(lags) < 15 OR list_min(lags) < 0 AS bad_lag,
           target_pickups < 0 OR (target_pickups IS NULL AND split = 'train') AS bad_label,
           id > min(id) OVER (PARTITION BY split, market_id, pickup_datetime) AS repeated_hour
    FROM (
        SELECT *, pickup_datetime + INTERVAL 5 HOUR AS target, list_value(*COLUMNS('_lag_')) AS lags
        FROM ({{both_splits}})
    )
)
SELECT split, id, problem, market_id
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (split, id, market_id)) INTO NAME problem VALUE failed)
WHERE failed

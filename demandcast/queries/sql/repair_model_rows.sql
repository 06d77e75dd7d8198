WITH cells AS (
    SELECT split, id, market_id, place, value, place BETWEEN 8 AND 14 AS is_date,
           CASE WHEN is_date THEN date_trunc('day', pickup_datetime) - to_days(place::INT - 7)
                ELSE date_trunc('hour', pickup_datetime) + to_hours(if(place = 15, 5, -place)) END AS period
    FROM ({{count_values}})
    JOIN ({{count_columns}}) USING (variable)
    JOIN ({{both_splits}}) USING (split, id, market_id)
),
filled AS (
    SELECT *, if(value >= 0, value, NULL) AS report,
           coalesce(report, if(min(report) OVER same = max(report) OVER same, min(report) OVER same, NULL)) AS repaired
    FROM cells
    WINDOW same AS (PARTITION BY market_id, is_date, period)
),
gathered AS (
    SELECT split, id, list(repaired ORDER BY place) AS counts, count(repaired) - count(report) AS restored
    FROM filled
    GROUP BY split, id
),
timed AS (
    SELECT *, hour(pickup_datetime + INTERVAL 5 HOUR)::INT AS due_hour,
           dayofweek(pickup_datetime + INTERVAL 5 HOUR)::INT + 1 AS due_dw
    FROM ({{both_splits}})
)
SELECT split, id, market_id, pickup_datetime, due_hour AS target_pickup_hour, due_dw AS target_pickup_dw,
       counts[1] AS pickups_hour_lag_0, counts[2] AS pickups_hour_lag_1, counts[3] AS pickups_hour_lag_2,
       counts[4] AS pickups_hour_lag_3, counts[5] AS pickups_hour_lag_4, counts[6] AS pickups_hour_lag_5,
       counts[7] AS pickups_hour_lag_6, counts[8] AS pickups_hour_lag_7, counts[9] AS pickups_date_lag_1,
       counts[10] AS pickups_date_lag_2, counts[11] AS pickups_date_lag_3, counts[12] AS pickups_date_lag_4,
       counts[13] AS pickups_date_lag_5, counts[14] AS pickups_date_lag_6, counts[15] AS pickups_date_lag_7,
       counts[16] AS target_pickups,
       (restored + (timed.target_pickup_hour IS DISTINCT FROM due_hour)::INT
                 + (timed.target_pickup_dw IS DISTINCT FROM due_dw)::INT)::INT AS repaired_values,
       (16 - list_count(counts))::INT AS missing_values
FROM timed JOIN gathered USING (split, id)

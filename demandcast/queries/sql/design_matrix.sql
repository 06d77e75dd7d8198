SELECT id,
       CASE WHEN target_pickup_hour BETWEEN 0 AND 23 AND target_pickup_dw BETWEEN 1 AND 7 AND list_count(lags) = 15
            THEN [(target_pickup_hour = h)::DOUBLE FOR h IN range(23)]
                 || [(target_pickup_dw = d)::DOUBLE FOR d IN range(1, 7)] || lags::DOUBLE[] END AS features,
       target_pickups
FROM (SELECT *, list_value(*COLUMNS('_lag_')) AS lags FROM model_train_rows)

WITH usable AS (
    SELECT *
    FROM (SELECT model_id, market_id AS serves, saved_at, coefficients.* FROM saved_models)
    WHERE len(hour_effects) = 24 AND len(weekday_effects) = 7 AND len(lag_weights) = 15
      AND len([x FOR x IN [intercept] || hour_effects || weekday_effects || lag_weights IF isfinite(x)]) = 47
)
SELECT id, market_id, target_pickups, model_id,
       CASE WHEN target_pickup_hour BETWEEN 0 AND 23 AND target_pickup_dw BETWEEN 1 AND 7 AND list_count(lags) = 15
            THEN intercept + hour_effects[target_pickup_hour + 1] + weekday_effects[target_pickup_dw]
                 + list_sum([lags[i] * lag_weights[i] FOR i IN range(1, 16)]) END AS forecasted_pickups
FROM (SELECT *, list_value(*COLUMNS('_lag_')) AS lags FROM model_test_rows)
LEFT JOIN usable ON serves = market_id AND saved_at <= pickup_datetime
QUALIFY row_number() OVER (PARTITION BY id ORDER BY saved_at DESC, model_id DESC) = 1

WITH sides AS (
    SELECT *, if(split = 'train', value, NULL) AS train, if(split = 'test', value, NULL) AS test
    FROM ({{count_values}})
), shares AS (
    SELECT *, abs(count(train) OVER below / nullif(count(train) OVER whole, 0)
                  - count(test) OVER below / nullif(count(test) OVER whole, 0)) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY market_id, variable), below AS (PARTITION BY market_id, variable ORDER BY value)
)
SELECT market_id, variable, count(train) AS train_rows, count(test) AS test_rows,
       avg(train) AS train_mean, avg(test) AS test_mean, max(gap) AS max_gap
FROM shares
GROUP BY ALL

WITH names AS ({{count_columns}}),
pairs AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b, a.place + 1 AS i, b.place + 1 AS j
    FROM names a JOIN names b ON a.place < b.place
)
SELECT variable_a, variable_b, regr_count(v[i], v[j])::BIGINT AS n_rows, nullif(corr(v[i], v[j]), 'NaN') AS correlation
FROM pairs LEFT JOIN (SELECT list_value(*COLUMNS('pickups')) AS v FROM model_train_rows) ON true
GROUP BY ALL

-- The per-zone training rows of the relation `trips`.
SELECT zone_id, row_number() OVER (PARTITION BY zone_id ORDER BY pickup_datetime) AS id, * EXCLUDE (zone_id)
FROM (SELECT * FROM ({{labelled_lags}}) QUALIFY dense_rank() OVER (ORDER BY pickup_date) > 7)

WITH input AS ({{both_splits}}),
splits AS (SELECT unnest(['train', 'test']) AS split)
SELECT split, variable, 'integer' AS var_type, NULL::VARCHAR[] AS levels, min(value) AS low, max(value) AS high,
       NULL::TIMESTAMP AS earliest, NULL::TIMESTAMP AS latest
FROM (SELECT * FROM splits LEFT JOIN input USING (split))
     UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('id$|pickups')))
GROUP BY split, variable
UNION ALL
SELECT split, 'pickup_datetime', 'timestamp', NULL, NULL, NULL, min(pickup_datetime), max(pickup_datetime)
FROM splits LEFT JOIN input USING (split)
GROUP BY split
UNION ALL
SELECT split, 'target_pickup_hour', 'factor', range(24)::VARCHAR[], NULL, NULL, NULL, NULL FROM splits
UNION ALL
SELECT split, 'target_pickup_dw', 'factor', (SELECT list(weekday_name ORDER BY number) FROM ({{weekday_names}})),
       NULL, NULL, NULL, NULL
FROM splits

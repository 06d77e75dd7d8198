SELECT pickup_date, count(nullif(counted, 0)) AS hour_count, count(*) AS filled_hour_count
FROM ({{overall_series}})
GROUP BY ALL
HAVING hour_count < 24
ORDER BY pickup_date

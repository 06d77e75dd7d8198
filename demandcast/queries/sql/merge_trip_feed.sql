SELECT trip_id, zone_id, pickup_datetime, received_at,
       CASE WHEN bool_and(is_line) OVER (PARTITION BY trip_id) THEN 'inserted'
            WHEN is_line THEN 'updated' ELSE 'kept' END AS action
FROM (
    SELECT trip_id, zone_id, pickup_datetime, received_at, false AS is_line FROM taxi_trips
    UNION ALL
    SELECT trip_id, zone_id, pickup_datetime, received_at, true FROM ({{parsed_lines}}) WHERE status = 'ok'
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY trip_id
    ORDER BY received_at DESC, pickup_datetime DESC NULLS LAST, zone_id DESC NULLS LAST, is_line DESC
)

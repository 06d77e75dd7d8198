-- Each delivered line once, with its status and its fields, which are only meaningful if it is ok.
WITH split AS (
    SELECT *, [nullif(trim(field, ' ' || chr(13)), '') FOR field IN string_split(line_text, ',')] AS f
    FROM (SELECT DISTINCT * FROM trip_feed_lines)
), typed AS (
    SELECT *, [if(field SIMILAR TO '-?[0-9]+', field, NULL) FOR field IN f] AS digits,
           try_cast(digits[1] AS BIGINT) AS trip_id,
           try_cast(digits[2] AS BIGINT) AS cab_id,
           try_cast(digits[3] AS BIGINT) AS zone_id,
           if(f[4] SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AND f[4] >= '0001',
              try_cast(f[4] AS TIMESTAMP), NULL) AS pickup_datetime,
           try_cast(digits[5] AS INT) AS trip_time_in_secs,
           try_cast(digits[6] AS INT) AS passenger_count,
           if(f[7] SIMILAR TO '-?\d+(\.\d+)?' AND isfinite(try_cast(f[7] AS DOUBLE)),
              try_cast(f[7] AS DOUBLE), NULL) AS trip_distance
    FROM split
)
SELECT *,
       CASE WHEN translate(f[1], 'TRIPD', 'tripd') = 'trip_id' THEN 'header'
            WHEN len(f) IS DISTINCT FROM 7 THEN 'bad_shape'
            WHEN list_count(f) > list_count([trip_id, cab_id, zone_id, year(pickup_datetime), trip_time_in_secs,
                                             passenger_count, trip_distance]) THEN 'bad_value'
            WHEN trip_id IS NULL OR pickup_datetime IS NULL THEN 'incomplete'
            ELSE 'ok' END AS status
FROM typed

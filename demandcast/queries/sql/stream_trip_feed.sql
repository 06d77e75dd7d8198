SELECT file_name, count(*) FILTER (status = 'ok') AS ok_lines, count(*) FILTER (status = 'header') AS header_lines,
       count(*) - ok_lines - header_lines AS rejected_lines,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM ({{load_trip_feed}})
GROUP BY file_name

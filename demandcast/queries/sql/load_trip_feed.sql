WITH lines AS ({{parsed_lines}})
SELECT file_name, line_no, lines.status, ok.trip_id, ok.cab_id, ok.zone_id, ok.pickup_datetime, ok.trip_time_in_secs,
       ok.passenger_count, ok.trip_distance
FROM lines LEFT JOIN (SELECT * FROM lines WHERE status = 'ok') ok USING (file_name, line_no)

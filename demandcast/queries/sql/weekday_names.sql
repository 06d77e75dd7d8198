SELECT unnest(range(1, 8))::INT AS number,
       unnest(['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday']) AS weekday_name

SELECT variable, avg(value) AS mean, stddev_samp(value) AS std_dev, min(value) AS min_value, max(value) AS max_value,
       count(value) AS valid_rows, count(id) - count(value) AS missing_rows
FROM ({{count_columns}}) LEFT JOIN (SELECT * FROM ({{count_values}}) WHERE split = 'train') USING (variable)
GROUP BY variable

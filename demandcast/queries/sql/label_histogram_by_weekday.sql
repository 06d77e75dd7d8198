SELECT weekday_name, bin, bin_low, bin_high, count(*) FILTER (target_pickup_dw = number) AS n_rows
FROM ({{binned_labels}}), ({{weekday_names}})
GROUP BY ALL

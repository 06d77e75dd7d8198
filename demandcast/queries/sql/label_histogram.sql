SELECT bin, bin_low, bin_high, count(id) AS n_rows FROM ({{binned_labels}}) GROUP BY ALL

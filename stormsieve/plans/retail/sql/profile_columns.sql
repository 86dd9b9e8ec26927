SELECT column_name, count(cal_date) AS n_rows, count(cal_date) - count(value) AS n_missing,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
       avg(value) AS mean_value, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM (SELECT column_name FROM $retail_source_catalog
      WHERE column_name = 'units' OR data_type = 'string' AND column_name <> 'codesum')
LEFT JOIN $sale_values USING (column_name)
GROUP BY column_name

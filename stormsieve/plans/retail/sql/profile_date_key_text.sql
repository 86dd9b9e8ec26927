WITH joined AS $sales_with_reports, cells AS (
    SELECT 'cal_date' AS column_name, cal_date::VARCHAR AS spelled,
           (cal_date - DATE '1970-01-01')::DOUBLE AS value
    FROM joined
    UNION ALL SELECT 'store_nbr', store_nbr::VARCHAR, store_nbr FROM joined
    UNION ALL SELECT 'item_nbr', item_nbr::VARCHAR, item_nbr FROM joined
    UNION ALL SELECT 'station_nbr', station_nbr::VARCHAR, station_nbr FROM joined
    UNION ALL SELECT 'codesum', codesum, NULL FROM joined
)
SELECT column_name, data_type, count(cells.column_name) AS n_rows,
       count(cells.column_name) - count(spelled) AS n_missing, count(DISTINCT spelled) AS n_distinct,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
       avg(value) AS mean_value, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM (VALUES ('cal_date', 'date'), ('store_nbr', 'bigint'), ('item_nbr', 'bigint'),
             ('station_nbr', 'bigint'), ('codesum', 'string')) AS wanted (column_name, data_type)
LEFT JOIN cells USING (column_name)
GROUP BY column_name, data_type

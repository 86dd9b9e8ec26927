WITH sales AS (SELECT * FROM $sales_on_log_scale WHERE units >= 0),
fences AS (
    SELECT item_nbr, quantile_cont(units_log, 0.25) AS q1, quantile_cont(units_log, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM sales
    GROUP BY item_nbr
)
SELECT cal_date, store_nbr, item_nbr, units, if(units_log < lower_fence, 'low', 'high') AS side,
       lower_fence, upper_fence
FROM sales JOIN fences USING (item_nbr)
WHERE units_log NOT BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9

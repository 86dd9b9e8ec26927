WITH readings AS (SELECT * FROM $sale_values WHERE column_name <> 'units'),
days AS (
    SELECT cal_date,
           CASE WHEN row_number() OVER by_date <= count(*) OVER () * 3 // 5 THEN 'train'
                WHEN row_number() OVER by_date <= count(*) OVER () * 4 // 5 THEN 'validate'
                ELSE 'test' END AS split_name
    FROM (SELECT DISTINCT cal_date FROM readings)
    WINDOW by_date AS (ORDER BY cal_date)
), learned AS (
    SELECT column_name, median(value) FILTER (split_name = 'train') AS train_median
    FROM readings JOIN days USING (cal_date)
    GROUP BY column_name
)
SELECT column_name AS measure, split_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       train_median, avg(coalesce(value, train_median)) AS mean_filled
FROM readings JOIN days USING (cal_date) JOIN learned USING (column_name)
GROUP BY ALL

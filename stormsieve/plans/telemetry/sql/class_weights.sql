-- With two labels, largest remainder is rounding to the nearest: halves go up for label 0 only.
WITH pool AS (
    SELECT label, count(*) AS n_samples, (sum(count(*)) OVER ())::BIGINT AS n
    FROM $distinct_samples
    GROUP BY label
), rest AS (
    SELECT label, n_samples, ceil(0.2 * n)::BIGINT AS drawn, n - drawn AS m,
           n_samples - (2 * drawn * n_samples + n - label) // (2 * n) AS n_rest
    FROM pool
), train AS (
    SELECT label, n_samples,
           n_rest - (2 * ceil(0.1875 * m)::BIGINT * n_rest + m - label) // (2 * m) AS n_train
    FROM rest
    WHERE m > 0
)
SELECT *, max(n_train) OVER () / n_train AS weight FROM train WHERE n_train > 0

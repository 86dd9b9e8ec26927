SELECT sample_id, label, min(sample_id) OVER twins AS group_id, count(*) OVER twins AS group_size,
       (n_features - len(called))::INT AS n_zeros
FROM (SELECT *, [pair FOR pair IN list_zip(apis, counts) IF pair[2] <> 0] AS called
      FROM $distinct_samples)
WINDOW twins AS (PARTITION BY label, called)
QUALIFY group_size > 1

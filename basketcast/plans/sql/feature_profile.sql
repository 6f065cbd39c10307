WITH scalars AS (
    SELECT eval_set,
           CAST(COLUMNS(lambda name: NOT regexp_full_match(name, '.*_id|emb_.*|eval_set|label')) AS DOUBLE)
    FROM ({feature_matrix_b})
)
SELECT eval_set, feature, count(*) AS n_rows, count(*) - count(value) AS n_null, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS std_value
FROM scalars UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (eval_set))))
GROUP BY eval_set, feature

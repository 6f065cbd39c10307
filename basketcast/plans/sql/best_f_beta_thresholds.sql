SELECT model, beta, i, threshold, tp, fp, fn,
       coalesce((1 + beta * beta) * tp / nullif((1 + beta * beta) * tp + fp + beta * beta * fn, 0), 0) AS f_beta
FROM ({_threshold_counts}), (SELECT unnest(CAST([0.5, 1, 2] AS DOUBLE[])) AS beta)
QUALIFY row_number() OVER (PARTITION BY model, beta ORDER BY f_beta DESC, i) = 1

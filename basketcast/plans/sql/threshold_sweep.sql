SELECT * EXCLUDE (model), coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       row_number() OVER (ORDER BY f1 DESC, i) = 1 AS is_best
FROM ({_threshold_counts})
WHERE model = 'main'

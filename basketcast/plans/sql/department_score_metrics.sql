WITH ranked AS (
    SELECT department_id, label, least(greatest(prediction, 1e-6), 1 - 1e-6) AS p,
           rank() OVER (PARTITION BY department_id ORDER BY prediction)
               + (count(*) OVER (PARTITION BY department_id, prediction) - 1) / 2 AS midrank
    FROM ({_labelled_scores}) LEFT JOIN products USING (product_id)
    WHERE model = 'main'
)
SELECT department_id, department, count(*) AS n_scores, count(*) FILTER (label = 1) AS n_positive,
       avg(CASE label WHEN 1 THEN -ln(p) ELSE -ln(1 - p) END) AS log_loss,
       (avg(midrank) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n_scores - n_positive, 0) AS auc
FROM ranked LEFT JOIN departments USING (department_id)
GROUP BY department_id, department

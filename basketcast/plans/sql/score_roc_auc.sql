WITH ranked AS (
    SELECT model, label,
           rank() OVER (PARTITION BY model ORDER BY prediction)
               + (count(*) OVER (PARTITION BY model, prediction) - 1) / 2 AS midrank
    FROM ({_labelled_scores})
)
SELECT model, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (avg(midrank) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM (VALUES ('main'), ('second')) m(model) LEFT JOIN ranked USING (model)
GROUP BY model

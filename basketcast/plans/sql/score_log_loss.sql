SELECT model, count(label) AS n_scores, count(*) FILTER (label = 1) AS n_positive,
       avg(CASE label WHEN 1 THEN -ln(p) WHEN 0 THEN -ln(1 - p) END) AS log_loss
FROM (VALUES ('main'), ('second')) m(model)
LEFT JOIN (SELECT *, least(greatest(prediction, 1e-6), 1 - 1e-6) AS p FROM ({_labelled_scores})) USING (model)
GROUP BY model

SELECT m.model, CAST(i AS INT) AS i, i / 98 AS threshold,
       count(*) FILTER (prediction > i / 98 AND label = 1) AS tp,
       count(*) FILTER (prediction > i / 98 AND label = 0) AS fp,
       count(*) FILTER (prediction <= i / 98 AND label = 1) AS fn
FROM (VALUES ('main'), ('second')) m(model) CROSS JOIN range(50) steps(i) LEFT JOIN ({_labelled_scores}) USING (model)
GROUP BY m.model, steps.i

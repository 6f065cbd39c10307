SELECT model, CAST(least(floor(10 * prediction), 9) AS INT) AS score_bin, count(*) AS n_scores,
       count(*) FILTER (label = 1) AS n_positive, avg(prediction) AS mean_prediction, avg(label) AS observed_rate
FROM ({_labelled_scores})
GROUP BY model, score_bin

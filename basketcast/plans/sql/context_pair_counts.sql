SELECT center_id, context_id, count(*) AS n_pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY center_id) AS context_share
FROM ({_neighbours})
GROUP BY center_id, context_id

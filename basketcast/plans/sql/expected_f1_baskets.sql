WITH scores AS ({_scores}), none_chances AS ({_none_chances})
FROM ({_best_baskets})

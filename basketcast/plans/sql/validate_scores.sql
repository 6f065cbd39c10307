WITH delivered AS (
    SELECT order_id, product_id, count(*) AS copies,
           bool_and(coalesce(isfinite(prediction) AND prediction BETWEEN 0 AND 1, false)) AS usable
    FROM main_scores GROUP BY ALL
), counted AS (
    SELECT order_id, count(user_id) AS n_candidates, count(copies) AS n_scored,
           CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS n_repeated, count(*) FILTER (NOT usable) AS n_invalid,
           count(*) FILTER (copies IS NULL) AS n_missing, count(*) FILTER (user_id IS NULL) AS n_extra
    FROM ({_candidates}) FULL JOIN delivered USING (order_id, product_id)
    GROUP BY order_id
)
SELECT *, n_repeated = 0 AND n_invalid = 0 AND n_missing = 0 AND n_extra = 0 AS ok FROM counted

WITH vectors AS (
    SELECT product_id, CAST(embedding AS DOUBLE[]) AS v FROM ({_usable_vectors})
), pairs AS (
    FROM ({_neighbours}) SEMI JOIN (FROM ({basket_holdout_split}) WHERE cohort = 'valid') USING (order_id)
), normalizers AS (
    SELECT c.product_id AS center_id, ln(sum(exp(list_inner_product(c.v, other.v)))) AS log_sum
    FROM vectors c, vectors other
    WHERE c.product_id IN (SELECT center_id FROM pairs)
    GROUP BY c.product_id
), rated AS (
    SELECT log_sum - list_inner_product(c.v, x.v) AS loss
    FROM pairs JOIN normalizers USING (center_id)
    JOIN vectors c ON c.product_id = center_id
    JOIN vectors x ON x.product_id = context_id
)
SELECT count(*) AS n_pairs, (SELECT count(*) FROM pairs) - count(*) AS n_skipped, avg(loss) AS loss FROM rated

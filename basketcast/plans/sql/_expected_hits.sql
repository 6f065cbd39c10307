-- From `scores`: E[2X / (k + X + Y)] and E[2X / (k + 1 + X + Y)] for every k, summed over the exact
-- distributions of X (purchases among the first k) and Y (among the rest).
WITH RECURSIVE ranked AS MATERIALIZED (
    SELECT order_id, prediction AS p,
           row_number() OVER (PARTITION BY order_id ORDER BY prediction DESC, product_id NULLS LAST) AS k
    FROM scores
), head(order_id, k, chances) AS (
    SELECT DISTINCT order_id, CAST(0 AS BIGINT), [CAST(1 AS DOUBLE)] FROM ranked
    UNION ALL
    SELECT r.order_id, r.k, [c[1] * (1 - p) + c[2] * p
           FOR c IN list_zip(list_append(chances, 0), list_prepend(0, chances))]
    FROM head h JOIN ranked r ON r.order_id = h.order_id AND r.k = h.k + 1
), tail(order_id, k, chances) AS (
    SELECT order_id, max(k), [CAST(1 AS DOUBLE)] FROM ranked GROUP BY order_id
    UNION ALL
    SELECT r.order_id, r.k - 1,
           [c[1] * (1 - p) + c[2] * p FOR c IN list_zip(list_append(chances, 0), list_prepend(0, chances))]
    FROM tail t JOIN ranked r ON r.order_id = t.order_id AND r.k = t.k
)
SELECT order_id, CAST(k AS INT) AS k, sum(px * py * 2 * x / greatest(k + x + y, 1)) AS alone,
       sum(px * py * 2 * x / (k + 1 + x + y)) AS beside_none
FROM (SELECT order_id, k, unnest(chances) AS px, unnest(range(len(chances))) AS x FROM head)
JOIN (SELECT order_id, k, unnest(chances) AS py, unnest(range(len(chances))) AS y FROM tail) USING (order_id, k)
GROUP BY order_id, k

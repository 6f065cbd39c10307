-- From `scores` and `none_chances`.
SELECT order_id, k, unnest([false, true]) AS with_none,
       unnest([alone, beside_none + 2 * p_none / (k + 2)]) AS expected_f1
FROM ({_expected_hits}) JOIN none_chances USING (order_id)

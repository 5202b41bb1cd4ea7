WITH RECURSIVE members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) / count(DISTINCT order_id) OVER () AS share,
        count(DISTINCT order_id) OVER () AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM billable_sales)
),
subsets AS (
    SELECT order_id, [product_id] AS ids, share * baskets AS expected FROM members
    UNION ALL
    SELECT order_id, list_append(ids, product_id) AS grown, expected * share
    FROM subsets JOIN members USING (order_id)
    WHERE product_id > ids[-1] AND len(ids) < 4
    QUALIFY count(*) OVER (PARTITION BY grown) >= 5
)
SELECT
    array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS order_count,
    count(*) / any_value(expected) AS lift
FROM subsets
WHERE len(ids) > 1
GROUP BY ids

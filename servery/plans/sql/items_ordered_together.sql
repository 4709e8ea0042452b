WITH entries AS (
    SELECT DISTINCT dim_sessions_id AS basket, original_item_id AS item
    FROM item_sales_fact
    JOIN {latest_versions} i ON dimension = 'PROD_ITEMS' AND member_id = prod_items_id
    WHERE quantity_sold > 0 AND dim_sessions_id >= 0 AND member_id >= 0 AND original_item_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets, count(DISTINCT basket) OVER () AS total FROM entries
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS together, a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) / a.baskets AS confidence, count(*) * a.total / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets, a.total
HAVING count(*) >= 3

WITH classed AS (
    SELECT item_id,
           CASE WHEN weighted = 0 THEN 'regular'
                WHEN weighted = 1 THEN 'custom'
                WHEN item_id IN (SELECT unnest(bundles).item_id FROM menus) THEN 'bundle'
                ELSE 'unlisted' END AS item_class,
           coalesce(len(prices), 0)::INT AS price_count,
           coalesce(len(selg_ids), 0)::INT AS group_count
    FROM menu_items
    LEFT JOIN {placed_categories} c USING (cat_id)
)
SELECT *,
       CASE WHEN item_class = 'bundle' AND price_count = 0 THEN '-20002'
            WHEN item_class = 'bundle' AND price_count > 1 THEN '-20005'
            WHEN item_class = 'custom' AND price_count > 0 THEN '-20004' END AS code
FROM classed

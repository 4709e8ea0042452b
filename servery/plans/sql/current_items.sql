WITH latest AS {latest_versions}
SELECT v.dimension, v.member_id, v.from_date, v.end_date, v.original_item_id, v.name, v.subtitle, v.description,
       v.price, v.price_name, v.allergenes, c.original_cat_id, m.original_menu_id
FROM {versions_at_instant} v
JOIN latest c ON c.dimension = 'PROD_CATEGORIES' AND c.member_id = v.prod_cat_id
JOIN latest m ON m.dimension = 'PROD_MENUS' AND m.member_id = v.prod_menus_id
WHERE v.dimension IN ('PROD_ITEMS', 'PROD_CUSTOM_ITEMS')

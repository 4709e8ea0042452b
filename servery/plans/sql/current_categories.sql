SELECT v.member_id, v.from_date, v.end_date, v.original_cat_id, v.name, v.description, v.lft, v.rgt, m.original_menu_id
FROM {versions_at_instant} v
JOIN {latest_versions} m ON m.dimension = 'PROD_MENUS' AND m.member_id = v.prod_menus_id
WHERE v.dimension = 'PROD_CATEGORIES'

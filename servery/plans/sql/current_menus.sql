SELECT member_id, v.from_date, v.end_date, l.original_menu_id, v.menu_name, v.menu_description,
       l.original_mt_id, v.mt_name
FROM {versions_at_instant} v
JOIN {latest_versions} l USING (dimension, member_id)
WHERE dimension = 'PROD_MENUS'

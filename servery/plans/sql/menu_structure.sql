SELECT cat_id, mt_id, mt_name, menu_id, menu_name, menu_description, cat_name, cat_description,
       weight AS cat_weight, row_number() OVER (ORDER BY mt_id, menu_id, lft, cat_id) AS position
FROM {placed_categories}

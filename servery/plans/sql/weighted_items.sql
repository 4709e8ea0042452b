SELECT item_id, menu_id, menu_name, cat_id, cat_name, weight,
       name AS item_name, subtitle AS item_subtitle, description AS item_description,
       row_number() OVER (ORDER BY menu_id, weight, lft, item_id) AS position
FROM menu_items
JOIN {placed_categories} c USING (cat_id)
WHERE weighted = 1

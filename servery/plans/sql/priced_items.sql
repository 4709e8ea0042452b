SELECT item_id, printf('%8.2f', price) AS item_price, mt_id, mt_name, menu_id, menu_name, cat_id, cat_name,
       name AS item_name, subtitle AS item_subtitle, description AS item_description,
       price_name AS item_price_name, row_number() OVER (ORDER BY item_id, price) AS position
FROM {item_prices} i
JOIN {placed_categories} c USING (cat_id)
WHERE weighted = 0

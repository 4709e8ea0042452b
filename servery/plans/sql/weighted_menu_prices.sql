SELECT menu_id, weight, printf('%8.2f', price) AS item_price, m.name AS menu_name, item_id,
       i.name AS item_name, subtitle AS item_subtitle, description AS item_description,
       price_name AS item_price_name, row_number() OVER (ORDER BY menu_id, weight, price) AS position
FROM (SELECT menu_id, name, unnest(bundles, recursive := true) FROM menus) m
JOIN {item_prices} i USING (item_id)

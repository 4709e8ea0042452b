SELECT year, month, original_menu_id, menu_name, original_item_id, item_name,
       count(*) AS lines, sum(quantity_sold)::BIGINT AS quantity, sum(amount) AS revenue
FROM {item_sales}
GROUP BY ALL

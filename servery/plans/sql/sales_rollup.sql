SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END
           AS time_level,
       CASE grouping(original_menu_id, original_cat_id) WHEN 0 THEN 'category' WHEN 1 THEN 'menu' ELSE 'all' END
           AS product_level,
       year, quarter, month, original_menu_id, original_cat_id, count(*) AS lines,
       sum(quantity_sold)::BIGINT AS quantity, sum(amount) AS revenue, count(DISTINCT dim_sessions_id) AS sessions
FROM {item_sales}
GROUP BY ROLLUP (year, quarter, month), ROLLUP (original_menu_id, original_cat_id)
HAVING count(*) > 0

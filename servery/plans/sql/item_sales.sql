WITH latest AS {latest_versions}, lines AS (
    SELECT f.*, i.original_item_id, c.member_id AS category, c.original_cat_id,
           c.prod_menus_id AS category_menu, i.prod_menus_id AS own_menu
    FROM {sale_lines} f
    JOIN latest i ON i.dimension = 'PROD_ITEMS' AND i.member_id = f.prod_items_id
    JOIN latest c ON c.dimension = 'PROD_CATEGORIES' AND c.member_id = i.prod_cat_id
), placed AS (
    SELECT f.*, m.member_id AS menu, m.original_menu_id
    FROM lines f JOIN latest m ON m.dimension = 'PROD_MENUS' AND m.member_id = category_menu AND m.original_mt_id = 1
    UNION ALL
    SELECT f.*, m.member_id, m.original_menu_id
    FROM lines f JOIN latest m ON m.dimension = 'PROD_MENUS' AND m.member_id = own_menu AND m.original_mt_id = 2
)
SELECT DISTINCT isf_guid, year(sold_at)::INT AS year, ((quarter(sold_at) + 1) // 2)::INT AS halfyear,
       quarter(sold_at)::INT AS quarter, month(sold_at)::INT AS month, day(sold_at)::INT AS day,
       week(sold_at)::INT AS week, isodow(sold_at)::INT AS weekday, upper(dayname(sold_at)) AS weekdayname,
       hour(sold_at)::INT AS hour, minute(sold_at)::INT AS minute,
       concat(g.last_name, ' ', g.first_name) AS cust_name, concat(e.last_name, ' ', e.first_name) AS emp_name,
       f.original_menu_id, dim_sessions_id, session_status, m.menu_name, f.original_cat_id, c.name AS cat_name,
       f.original_item_id, i.name AS item_name, quantity_sold, amount
FROM placed f
JOIN dim_sessions USING (dim_sessions_id)
JOIN latest g ON g.dimension = 'DIM_CUSTOMERS' AND g.member_id = dim_customers_id
JOIN latest e ON e.dimension = 'DIM_EMPLOYEES' AND e.member_id = dim_employees_id
JOIN dim_versions i ON i.dimension = 'PROD_ITEMS' AND i.member_id = prod_items_id
    AND i.from_date <= sold_at AND sold_at < i.end_date
JOIN dim_versions c ON c.dimension = 'PROD_CATEGORIES' AND c.member_id = category
    AND c.from_date <= sold_at AND sold_at < c.end_date
JOIN dim_versions m ON m.dimension = 'PROD_MENUS' AND m.member_id = menu
    AND m.from_date <= sold_at AND sold_at < m.end_date

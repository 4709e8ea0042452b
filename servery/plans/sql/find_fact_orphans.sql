WITH keys AS (
    SELECT 'item_sales_fact' AS source, prod_items_id, dim_employees_id, dim_sessions_id, dim_customers_id
    FROM item_sales_fact
    UNION ALL BY NAME
    SELECT 'details' AS source, * EXCLUDE (disf_guid)
    FROM (SELECT unnest(details, recursive := true) FROM item_sales_fact)
    UNION ALL BY NAME
    SELECT 'payment_fact' AS source, dim_employees_id, dim_sessions_id, dim_customers_id, dim_payment_methods_id
    FROM payment_fact
    UNION ALL BY NAME
    SELECT 'dim_versions' AS source, prod_cat_id, prod_menus_id
    FROM dim_versions
), used AS (
    UNPIVOT keys ON COLUMNS(* EXCLUDE (source)) INTO NAME column_name VALUE missing_id
), known (column_name, missing_id) AS (
    SELECT if(dimension = 'PROD_CATEGORIES', 'prod_cat_id', lower(dimension) || '_id'), member_id FROM dim_versions
    UNION ALL SELECT 'dim_sessions_id', dim_sessions_id FROM dim_sessions
    UNION ALL SELECT 'dim_payment_methods_id', unnest([1, 2, 3, -404])
)
SELECT source, column_name, missing_id, count(*) AS uses
FROM used ANTI JOIN known USING (column_name, missing_id)
GROUP BY ALL

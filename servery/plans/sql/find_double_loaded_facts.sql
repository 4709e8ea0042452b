WITH facts AS (
    SELECT 'line' AS source, isf_guid AS guid, dim_sessions_id, load_timestamp, quantity_sold * price AS amount,
           concat_ws('/', quantity_sold, price, dim_date_id, dim_time_id, prod_items_id,
                     dim_employees_id, dim_customers_id) AS content
    FROM item_sales_fact
    UNION ALL
    SELECT 'payment', pf_guid, dim_sessions_id, load_timestamp, price_paid,
           concat_ws('/', price_paid, discount, bonus_points, dim_date_id, dim_time_id,
                     dim_employees_id, dim_payment_methods_id, dim_customers_id)
    FROM payment_fact
)
SELECT source, guid AS fact_guid, first_value(guid) OVER loads AS original_guid, dim_sessions_id,
       (epoch_us(load_timestamp) - epoch_us(first_value(load_timestamp) OVER loads)) // 1000000 AS delay_seconds,
       amount::DECIMAL(38, 2) AS amount
FROM facts
WINDOW loads AS (PARTITION BY source, dim_sessions_id, content ORDER BY load_timestamp, guid)
QUALIFY load_timestamp > first_value(load_timestamp) OVER loads

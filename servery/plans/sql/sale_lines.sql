-- Order lines with their sale minute and amount.
SELECT *,
       TIMESTAMP '2010-01-01' + to_days(dim_date_id - 1) + to_minutes(dim_time_id - 1) AS sold_at,
       (quantity_sold * price)::DECIMAL(38, 2) AS amount
FROM item_sales_fact

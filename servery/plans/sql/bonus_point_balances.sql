SELECT pf_guid, dim_customers_id, row_number() OVER so_far AS payment_no,
       TIMESTAMP '2010-01-01' + to_days(dim_date_id - 1) + to_minutes(dim_time_id - 1) AS paid_at,
       bonus_points, sum(bonus_points) OVER so_far AS balance,
       dim_date_id - lag(dim_date_id) OVER so_far AS days_since_last
FROM payment_fact
WHERE dim_customers_id >= 0
WINDOW so_far AS (PARTITION BY dim_customers_id ORDER BY dim_date_id, dim_time_id, pf_guid)

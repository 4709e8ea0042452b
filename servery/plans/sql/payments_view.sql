WITH latest AS {latest_versions}, methods (dim_payment_methods_id, payment_method) AS (
    VALUES (1, 'Cash'), (2, 'VISA'), (3, 'Credit Card'), (-404, 'Payment not recognized')
)
SELECT pf_guid, year(d)::INT AS year, ((quarter(d) + 1) // 2)::INT AS halfyear, quarter(d)::INT AS quarter,
       month(d)::INT AS month, upper(monthname(d)) AS monthname, week(d)::INT AS week, isodow(d)::INT AS weekday,
       upper(dayname(d)) AS weekdayname, day(d)::INT AS day, dim_sessions_id, session_status,
       price_paid, bonus_points, discount, payment_method,
       concat(e.last_name, ' ', e.first_name) AS emp_name, concat(g.last_name, ' ', g.first_name) AS cust_name
FROM (SELECT *, DATE '2009-12-31' + dim_date_id AS d FROM payment_fact)
JOIN dim_sessions USING (dim_sessions_id)
JOIN methods USING (dim_payment_methods_id)
JOIN latest e ON e.dimension = 'DIM_EMPLOYEES' AND e.member_id = dim_employees_id
JOIN latest g ON g.dimension = 'DIM_CUSTOMERS' AND g.member_id = dim_customers_id

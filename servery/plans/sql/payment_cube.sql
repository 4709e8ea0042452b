SELECT coalesce(m, 'ALL') AS pay_month, coalesce(p.payment_method, 'ALL') AS payment_method,
       coalesce(p.session_status, 'ALL') AS session_status, count(*) AS payments, sum(price_paid) AS paid,
       sum(discount) AS discount, sum(bonus_points) AS bonus_points, count(DISTINCT dim_sessions_id) AS sessions
FROM (SELECT *, printf('%d-%02d', year, month) AS m FROM {payments_view}) p
GROUP BY CUBE (m, p.payment_method, p.session_status)
HAVING count(*) > 0

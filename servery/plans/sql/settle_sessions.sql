WITH accounts AS (
    SELECT dim_sessions_id, session_status, coalesce(l.n, 0) AS lines, coalesce(l.total, 0) AS bill,
           (bill * 0.05)::DECIMAL(38, 4) AS bonus_points,
           coalesce(p.n, 0) AS payments, coalesce(p.total, 0) AS paid, coalesce(p.off, 0) AS discount
    FROM dim_sessions
    LEFT JOIN (SELECT dim_sessions_id, count(*) AS n, sum(amount) AS total FROM {sale_lines} GROUP BY ALL) l
        USING (dim_sessions_id)
    LEFT JOIN (SELECT dim_sessions_id, count(*) AS n, sum(price_paid) AS total, sum(discount) AS off
               FROM payment_fact GROUP BY ALL) p USING (dim_sessions_id)
)
SELECT *, paid - bill AS balance,
       CASE WHEN balance = 0 THEN 'settled' WHEN balance > 0 THEN 'overpaid'
            WHEN payments = 0 THEN 'unpaid' ELSE 'short' END AS verdict
FROM accounts

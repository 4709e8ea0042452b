WITH titled AS (
    SELECT date_trunc('month', sold_at)::DATE AS sale_month, coalesce(job_title, '(unknown)') AS job_title,
           dim_employees_id, amount
    FROM {sale_lines} s
    LEFT JOIN (FROM dim_versions WHERE dimension = 'DIM_EMPLOYEES') e
        ON member_id = dim_employees_id AND from_date <= sold_at AND sold_at < end_date
    QUALIFY row_number() OVER (PARTITION BY isf_guid ORDER BY from_date DESC) = 1
)
SELECT sale_month, job_title, count(*) AS lines, count(DISTINCT dim_employees_id) AS employees, sum(amount) AS revenue
FROM titled
GROUP BY ALL

WITH RECURSIVE revenue AS (
    SELECT original_emp_id AS pers_id, sum(amount) AS own
    FROM {sale_lines} s
    JOIN {latest_versions} e ON dimension = 'DIM_EMPLOYEES' AND member_id = dim_employees_id AND member_id >= 0
    GROUP BY ALL
), staff AS (
    SELECT pers_id, manager_id, coalesce(own, 0) AS own
    FROM persons LEFT JOIN revenue USING (pers_id)
    WHERE job_id IS NOT NULL
), walks (walker, own, boss, visited) AS (
    SELECT s.pers_id, s.own, m.pers_id, [m.pers_id] FROM staff s JOIN staff m ON m.pers_id = s.manager_id
    UNION ALL
    SELECT walker, w.own, m.pers_id, list_append(visited, m.pers_id)
    FROM walks w JOIN staff b ON b.pers_id = boss JOIN staff m ON m.pers_id = b.manager_id
    WHERE NOT list_contains(visited, m.pers_id)
)
SELECT pers_id, count(*) FILTER (walker <> boss) AS team_size,
       coalesce(max(len(visited)) FILTER (walker <> boss), 0)::INT AS levels_below,
       count(*) FILTER (walker = boss) > 0 AS in_loop,
       s.own AS own_revenue, s.own + coalesce(sum(w.own) FILTER (walker <> boss), 0) AS team_revenue
FROM staff s LEFT JOIN walks w ON boss = pers_id
GROUP BY pers_id, s.own

WITH moved AS (
    SELECT *,
           if(dimension <> 'DIM_CUSTOMERS' AND from_date = min(from_date) OVER (PARTITION BY dimension, chain),
              least(from_date, TIMESTAMP '2023-01-01'), from_date) AS new_from
    FROM {chained_versions}
)
SELECT dimension, member_id,
       strftime(v.from_date, '%Y-%m-%d %H:%M:%S') AS old_from_date,
       strftime(new_from, '%Y-%m-%d %H:%M:%S') AS from_date,
       strftime(v.end_date, '%Y-%m-%d %H:%M:%S') AS end_date,
       count(isf_guid) AS lines_gained
FROM moved v
LEFT JOIN (SELECT *, 'PROD_ITEMS' AS sold FROM {sale_lines}) s
    ON sold = dimension AND prod_items_id = member_id AND sold_at >= new_from AND sold_at < v.from_date
GROUP BY ALL

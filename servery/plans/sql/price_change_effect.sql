WITH changes AS (
    SELECT member_id AS prod_items_id, from_date AS changed_at,
           lag(price) OVER (PARTITION BY member_id ORDER BY from_date) AS old_price, price AS new_price
    FROM dim_versions
    WHERE dimension = 'PROD_ITEMS'
    QUALIFY old_price <> new_price
)
SELECT c.*,
       coalesce(sum(quantity_sold) FILTER (sold_at < changed_at), 0)::BIGINT AS quantity_before,
       coalesce(sum(quantity_sold) FILTER (sold_at >= changed_at), 0)::BIGINT AS quantity_after,
       coalesce(sum(amount) FILTER (sold_at < changed_at), 0) AS revenue_before,
       coalesce(sum(amount) FILTER (sold_at >= changed_at), 0) AS revenue_after
FROM changes c
LEFT JOIN {sale_lines} s ON s.prod_items_id = c.prod_items_id
    AND sold_at >= changed_at - INTERVAL 28 DAYS AND sold_at < changed_at + INTERVAL 28 DAYS
GROUP BY ALL

WITH items AS (
    SELECT year, quarter, original_menu_id, original_item_id,
           sum(quantity_sold)::BIGINT AS quantity, sum(amount) AS revenue
    FROM {item_sales}
    WHERE original_menu_id IS NOT NULL AND original_item_id IS NOT NULL
    GROUP BY ALL
)
SELECT year, quarter, original_menu_id,
       (row_number() OVER (menu ORDER BY revenue DESC, original_item_id))::INT AS item_rank,
       original_item_id, quantity, revenue, revenue::DOUBLE / nullif(sum(revenue) OVER menu, 0)::DOUBLE AS share
FROM items
WINDOW menu AS (PARTITION BY year, quarter, original_menu_id)
QUALIFY item_rank <= 3

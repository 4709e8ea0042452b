WITH choices AS (
    SELECT DISTINCT original_selg_id, original_sel_id, isf_guid
    FROM {detailed_item_sales}
    WHERE original_selg_id >= 0 AND original_sel_id >= 0
), counted AS (
    SELECT original_selg_id, original_sel_id, count(*) AS lines, sum(quantity_sold)::BIGINT AS quantity
    FROM choices JOIN item_sales_fact USING (isf_guid)
    GROUP BY ALL
)
SELECT *, lines / sum(lines) OVER (PARTITION BY original_selg_id) AS share,
       (rank() OVER (PARTITION BY original_selg_id ORDER BY lines DESC))::INT AS sel_rank
FROM counted

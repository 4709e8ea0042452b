SELECT isf_guid, disf_guid, c.original_item_id AS custom_original_item_id, c.name AS custom_item_name,
       s.original_selg_id, s.selg_name, s.original_sel_id, s.sel_name, e.original_exitem_id, e.name AS extra_item_name
FROM (SELECT isf_guid, sold_at, unnest(details, recursive := true) FROM {sale_lines})
JOIN dim_versions c ON c.dimension = 'PROD_CUSTOM_ITEMS' AND c.member_id = prod_custom_items_id
    AND c.from_date <= sold_at AND sold_at < c.end_date
JOIN dim_versions s ON s.dimension = 'DIM_SELECTIONS' AND s.member_id = dim_selections_id
    AND s.from_date <= sold_at AND sold_at < s.end_date
JOIN dim_versions e ON e.dimension = 'DIM_EXTRA_ITEMS' AND e.member_id = dim_extra_items_id
    AND e.from_date <= sold_at AND sold_at < e.end_date

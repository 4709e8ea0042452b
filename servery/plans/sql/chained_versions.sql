-- Versions with their natural key, and the chain of versions that they belong to.
SELECT *,
       CASE dimension
           WHEN 'PROD_MENUS' THEN [original_menu_id]::TEXT
           WHEN 'PROD_CATEGORIES' THEN [original_cat_id]::TEXT
           WHEN 'PROD_ITEMS' THEN [original_item_id, price]::TEXT
           WHEN 'PROD_CUSTOM_ITEMS' THEN [original_item_id]::TEXT
           WHEN 'DIM_SELECTIONS' THEN [original_selg_id, original_sel_id]::TEXT
           WHEN 'DIM_EXTRA_ITEMS' THEN [original_exitem_id]::TEXT
           WHEN 'DIM_EMPLOYEES' THEN [original_emp_id]::TEXT
           WHEN 'DIM_CUSTOMERS' THEN [original_pers_id]::TEXT
       END AS natural_key,
       if(dimension IN ('PROD_CUSTOM_ITEMS', 'DIM_SELECTIONS', 'DIM_EXTRA_ITEMS'), natural_key, member_id::TEXT) AS chain
FROM dim_versions

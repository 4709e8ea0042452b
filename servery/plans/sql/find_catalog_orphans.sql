WITH used (reference, target, id) AS (
    SELECT 'persons.manager_id', 'staff', manager_id FROM persons
    UNION ALL SELECT 'persons.job_id', 'job', job_id FROM persons
    UNION ALL SELECT 'catalog_lists.parent_job_id', 'job', parent_job_id FROM catalog_lists
    UNION ALL SELECT 'menus.mt_id', 'menu_type', mt_id FROM menus
    UNION ALL SELECT 'menus.bundles', 'item', unnest(bundles).item_id FROM menus
    UNION ALL SELECT 'nested_categories.menu_id', 'menu', menu_id FROM nested_categories
    UNION ALL SELECT 'menu_items.cat_id', 'category', cat_id FROM menu_items
    UNION ALL SELECT 'menu_items.selg_ids', 'selection_group', unnest(selg_ids) FROM menu_items
    UNION ALL SELECT 'menu_items.exitem_ids', 'extra_item', unnest(exitem_ids) FROM menu_items
    UNION ALL SELECT 'catalog_lists.sel_ids', 'selection', unnest(sel_ids) FROM catalog_lists
), known (target, id) AS (
    SELECT kind, entry_id FROM catalog_lists
    UNION ALL SELECT 'staff', pers_id FROM persons WHERE job_id IS NOT NULL
    UNION ALL SELECT 'item', item_id FROM menu_items
    UNION ALL SELECT 'menu', menu_id FROM menus
    UNION ALL SELECT 'category', cat_id FROM nested_categories
)
SELECT reference, id AS missing_id, count(*) AS uses
FROM used ANTI JOIN known USING (target, id)
WHERE id IS NOT NULL
GROUP BY ALL

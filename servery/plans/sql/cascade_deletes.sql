WITH gone_menus AS (
    SELECT menu_id FROM menus INTERSECT SELECT menu_id FROM edit_commands WHERE op = 'delete_menu'
), gone_categories AS (
    SELECT cat_id FROM nested_categories INTERSECT SELECT cat_id FROM edit_commands WHERE op = 'delete_nested_category'
), gone_items AS (
    SELECT item_id FROM menu_items INTERSECT SELECT item_id FROM edit_commands WHERE op = 'delete_item'
), gone_groups AS (
    SELECT entry_id FROM catalog_lists WHERE kind = 'selection_group'
    INTERSECT SELECT selg_id FROM edit_commands WHERE op = 'delete_selection_group'
), gone_selections AS (
    SELECT entry_id FROM catalog_lists WHERE kind = 'selection'
    INTERSECT SELECT sel_id FROM edit_commands WHERE op = 'delete_selection'
)
SELECT 'item_prices' AS child, item_id AS owner_id, NULL::BIGINT AS other_id, price, 'deleted' AS effect
FROM {item_prices}
WHERE item_id IN (FROM gone_items)
UNION ALL
SELECT 'items_selgs', item_id, id, NULL, 'deleted'
FROM (SELECT item_id, unnest(selg_ids) AS id FROM menu_items)
WHERE item_id IN (FROM gone_items) OR id IN (FROM gone_groups)
UNION ALL
SELECT 'items_eitems', item_id, unnest(exitem_ids), NULL, 'deleted'
FROM menu_items
WHERE item_id IN (FROM gone_items)
UNION ALL
SELECT 'selgs_sels', entry_id, id, NULL, 'deleted'
FROM (SELECT entry_id, unnest(sel_ids) AS id FROM catalog_lists)
WHERE entry_id IN (FROM gone_groups) OR id IN (FROM gone_selections)
UNION ALL
SELECT 'w_menus_prices', menu_id, weight, NULL, 'deleted'
FROM (SELECT menu_id, unnest(bundles, recursive := true) FROM menus)
WHERE menu_id IN (FROM gone_menus) OR item_id IN (FROM gone_items)
UNION ALL
SELECT 'items', item_id, cat_id, NULL, 'set_null'
FROM menu_items
WHERE cat_id IN (FROM gone_categories) AND item_id NOT IN (FROM gone_items)
UNION ALL
SELECT 'nested_categories', cat_id, menu_id, NULL, 'blocks'
FROM nested_categories
WHERE menu_id IN (FROM gone_menus) AND cat_id NOT IN (FROM gone_categories)

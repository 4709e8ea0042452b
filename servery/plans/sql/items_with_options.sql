SELECT item_id, i.name, count(DISTINCT g.entry_id) AS "groups", count(s.sel_id) AS selections
FROM (SELECT item_id, name, unnest(selg_ids) AS selg_id FROM menu_items) i
JOIN catalog_lists g ON g.kind = 'selection_group' AND g.entry_id = i.selg_id
LEFT JOIN {selection_catalog} s USING (selg_id)
GROUP BY ALL

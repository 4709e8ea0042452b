SELECT g.entry_id AS selg_id, s.entry_id AS sel_id, g.name AS sg_name, s.name AS sel_name,
       s.description AS sel_description, row_number() OVER (ORDER BY g.entry_id, s.entry_id) AS position
FROM (SELECT *, unnest(sel_ids) AS offered FROM catalog_lists WHERE kind = 'selection_group') g
JOIN catalog_lists s ON s.kind = 'selection' AND s.entry_id = g.offered

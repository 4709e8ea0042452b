-- Categories whose menu and menu type exist.
SELECT c.cat_id, c.name AS cat_name, c.description AS cat_description, c.weight, c.lft,
       m.menu_id, m.name AS menu_name, m.description AS menu_description,
       m.mt_id, t.name AS mt_name, t.weighted
FROM nested_categories c
JOIN menus m USING (menu_id)
JOIN catalog_lists t ON t.kind = 'menu_type' AND t.entry_id = m.mt_id

SELECT dimension, member_id, from_date, end_date, original_selg_id, selg_name, original_sel_id, sel_name,
       sel_description, original_exitem_id, name, price, allergenes
FROM {versions_at_instant}
WHERE dimension IN ('DIM_SELECTIONS', 'DIM_EXTRA_ITEMS')

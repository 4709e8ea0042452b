WITH stored AS (
    SELECT dimension, member_id,
           arg_max_null(coalesce(menu_name, sel_name, last_name, name), from_date) AS label, count(*) AS versions
    FROM dim_versions
    GROUP BY ALL
    UNION ALL
    SELECT 'DIM_SESSIONS', dim_sessions_id, session_guid, 1 FROM dim_sessions
), reserved (dimension, member_id, label) AS (
    -- The reserved members and their labels.
    VALUES ('PROD_MENUS', -404, 'Unknown Menu'), ('PROD_MENUS', -2, 'Weighted Menu'),
           ('PROD_CATEGORIES', -404, 'Unknown Category'), ('PROD_CATEGORIES', -2, 'Weighted Menu'),
           ('PROD_ITEMS', -404, 'Unknown Item'),
           ('PROD_CUSTOM_ITEMS', -404, 'Unknown Custom Item'), ('PROD_CUSTOM_ITEMS', -1, 'No Custom Item Selected'),
           ('DIM_SELECTIONS', -404, 'Unknown Selection'), ('DIM_SELECTIONS', -1, 'No Selection'),
           ('DIM_EXTRA_ITEMS', -404, 'Unknown Extra Item'), ('DIM_EXTRA_ITEMS', -1, 'No Extra Item Selected'),
           ('DIM_EMPLOYEES', -404, 'Unknown Employee'), ('DIM_EMPLOYEES', -10, 'Tablet PC'),
           ('DIM_CUSTOMERS', -404, 'N/A'), ('DIM_SESSIONS', -404, '-1'),
           ('DIM_PAYMENT_METHODS', -404, 'Payment not recognized'), ('DIM_PAYMENT_METHODS', 1, 'Cash'),
           ('DIM_PAYMENT_METHODS', 2, 'VISA'), ('DIM_PAYMENT_METHODS', 3, 'Credit Card')
)
SELECT *, false AS added FROM stored
UNION ALL
SELECT *, 1, true FROM reserved ANTI JOIN stored USING (dimension, member_id)

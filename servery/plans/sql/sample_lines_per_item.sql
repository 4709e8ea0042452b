SELECT prod_items_id,
       (row_number() OVER (PARTITION BY prod_items_id ORDER BY md5('42:' || isf_guid), isf_guid))::INT AS pick,
       isf_guid, quantity_sold, price
FROM item_sales_fact
QUALIFY pick <= 3

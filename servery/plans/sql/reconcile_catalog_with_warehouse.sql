WITH wanted AS (
    SELECT * FROM {item_prices} i JOIN {classify_items} k USING (item_id) WHERE item_class IN ('regular', 'bundle')
), held AS (
    SELECT *
    FROM dim_versions
    WHERE dimension = 'PROD_ITEMS' AND member_id >= 0 AND end_date = TIMESTAMP '2999-12-31'
      AND original_item_id IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY original_item_id, price ORDER BY member_id DESC, from_date DESC) = 1
), compared AS (
    SELECT coalesce(c.item_id, w.original_item_id) AS item_id, coalesce(c.price, w.price) AS price,
           CASE WHEN w.member_id IS NULL THEN 'missing' WHEN c.item_id IS NULL THEN 'surplus' ELSE 'changed' END AS finding,
           [if(c.allergenes IS DISTINCT FROM w.allergenes, 'allergenes', NULL),
            if(coalesce(c.description, '') <> coalesce(w.description, ''), 'description', NULL),
            if(coalesce(c.name, '') <> coalesce(w.name, ''), 'name', NULL),
            if(coalesce(c.price_name, '') <> coalesce(w.price_name, ''), 'price_name', NULL),
            if(coalesce(c.subtitle, '') <> coalesce(w.subtitle, ''), 'subtitle', NULL)] AS columns_or_nulls,
           w.member_id
    FROM wanted c FULL JOIN held w ON w.original_item_id = c.item_id AND w.price = c.price
)
SELECT item_id, price, finding,
       if(finding = 'changed', list_sort(list_distinct(columns_or_nulls)), []) AS differing, member_id
FROM compared
WHERE finding <> 'changed' OR len(differing) > 0

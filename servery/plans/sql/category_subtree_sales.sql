WITH latest AS {latest_versions}, revenue AS (
    SELECT prod_cat_id AS member_id, sum(amount) AS own
    FROM {sale_lines} f JOIN latest ON dimension = 'PROD_ITEMS' AND member_id = prod_items_id
    GROUP BY prod_cat_id
), categories AS (
    SELECT member_id, name, prod_menus_id, lft, rgt, coalesce(own, 0) AS own
    FROM latest LEFT JOIN revenue USING (member_id)
    WHERE dimension = 'PROD_CATEGORIES'
), containment AS (
    SELECT a.member_id AS above, b.member_id AS below, b.own
    FROM categories a JOIN categories b ON a.prod_menus_id = b.prod_menus_id AND a.lft < b.lft AND a.rgt > b.rgt
)
SELECT member_id AS prod_cat_id, name,
       (SELECT count(*) FROM containment WHERE below = member_id)::INT AS depth,
       (SELECT count(*) FROM containment WHERE above = member_id)::INT AS descendants,
       own AS own_revenue,
       own + (SELECT coalesce(sum(k.own), 0) FROM containment k WHERE above = member_id) AS subtree_revenue
FROM categories

-- Items, once per price.
SELECT * EXCLUDE (prices), unnest(prices, recursive := true)
FROM menu_items

-- Grid shops, items and categories never seen in the sales history.
WITH items AS (SELECT DISTINCT item_id, item_category_id FROM item_catalog),
gs AS (SELECT DISTINCT shop_id FROM forecast_grid),
gi AS (SELECT DISTINCT item_id FROM forecast_grid),
gc AS (SELECT DISTINCT i.item_category_id FROM forecast_grid g JOIN items i USING (item_id)),
sc AS (SELECT DISTINCT i.item_category_id FROM sales_train s JOIN items i USING (item_id))
SELECT 'shop_id' AS key_name, (SELECT COUNT(*) FROM gs) AS n_grid,
       (SELECT COUNT(*) FROM gs WHERE shop_id NOT IN (SELECT shop_id FROM sales_train)) AS n_missing
UNION ALL
SELECT 'item_id', (SELECT COUNT(*) FROM gi),
       (SELECT COUNT(*) FROM gi WHERE item_id NOT IN (SELECT item_id FROM sales_train))
UNION ALL
SELECT 'item_category_id', (SELECT COUNT(*) FROM gc),
       (SELECT COUNT(*) FROM gc WHERE item_category_id NOT IN (SELECT item_category_id FROM sc))

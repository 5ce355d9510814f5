-- Grid items without any sales line.
WITH items AS (SELECT DISTINCT item_id, item_name, item_category_id FROM item_catalog),
g AS (SELECT item_id, COUNT(*) AS n_grid_shops FROM forecast_grid GROUP BY item_id)
SELECT g.item_id, i.item_name, i.item_category_id, g.n_grid_shops
FROM g LEFT JOIN items i USING (item_id)
WHERE g.item_id NOT IN (SELECT item_id FROM sales_train)

-- Uncleaned history of forecast shops stacked with the grid at period 34.
WITH panel AS (SELECT date_block_num, shop_id, item_id, CAST(COALESCE(SUM(item_cnt_day), 0) AS DOUBLE) AS item_cnt_month, AVG(item_price) AS mean_month_price FROM sales_train GROUP BY date_block_num, shop_id, item_id),
items AS (SELECT DISTINCT item_id, item_category_id FROM item_catalog)
SELECT CAST(-1 AS BIGINT) AS ID, CAST(p.date_block_num AS INTEGER) AS date_block_num, p.shop_id, p.item_id,
       i.item_category_id, CAST(p.date_block_num % 12 + 1 AS INTEGER) AS month, p.item_cnt_month, p.mean_month_price
FROM panel p LEFT JOIN items i USING (item_id)
WHERE p.shop_id IN (SELECT shop_id FROM forecast_grid)
UNION ALL
SELECT g.ID, 34, g.shop_id, g.item_id, i.item_category_id, 11, NULL, NULL
FROM forecast_grid g LEFT JOIN items i USING (item_id)

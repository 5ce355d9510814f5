-- Uncleaned monthly panel: units, mean price, category and month.
WITH items AS (SELECT DISTINCT item_id, item_category_id FROM item_catalog),
panel AS (
  SELECT date_block_num, shop_id, item_id,
         CAST(COALESCE(SUM(item_cnt_day), 0) AS DOUBLE) AS item_cnt_month,
         AVG(item_price) AS mean_month_price
  FROM sales_train GROUP BY date_block_num, shop_id, item_id
)
SELECT CAST(p.date_block_num AS INTEGER) AS date_block_num, p.shop_id, p.item_id,
       p.item_cnt_month, p.mean_month_price, i.item_category_id,
       CAST(p.date_block_num % 12 + 1 AS INTEGER) AS month
FROM panel p LEFT JOIN items i ON i.item_id = p.item_id

-- Units of the same shop-item series 1..3 observed months earlier.
WITH panel AS (SELECT date_block_num, shop_id, item_id, CAST(COALESCE(SUM(item_cnt_day), 0) AS DOUBLE) AS item_cnt_month, AVG(item_price) AS mean_month_price FROM sales_train GROUP BY date_block_num, shop_id, item_id)
SELECT CAST(date_block_num AS INTEGER) AS date_block_num, shop_id, item_id,
  COALESCE(LAG(item_cnt_month, 1) OVER w, 0) AS item_shop_cnt_month_lag_1,
  COALESCE(LAG(item_cnt_month, 2) OVER w, 0) AS item_shop_cnt_month_lag_2,
  COALESCE(LAG(item_cnt_month, 3) OVER w, 0) AS item_shop_cnt_month_lag_3
FROM panel WINDOW w AS (PARTITION BY shop_id, item_id ORDER BY date_block_num)

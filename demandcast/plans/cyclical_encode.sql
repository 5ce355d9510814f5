-- Calendar month on the unit circle.
WITH panel AS (SELECT date_block_num, shop_id, item_id, CAST(COALESCE(SUM(item_cnt_day), 0) AS DOUBLE) AS item_cnt_month, AVG(item_price) AS mean_month_price FROM sales_train GROUP BY date_block_num, shop_id, item_id)
SELECT CAST(date_block_num AS INTEGER) AS date_block_num, shop_id, item_id,
  sin(2 * pi() * (date_block_num % 12 + 1) / 12) AS month_sin,
  cos(2 * pi() * (date_block_num % 12 + 1) / 12) AS month_cos
FROM panel

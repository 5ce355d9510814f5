-- Monthly units and mean price scaled to [0, 1].
WITH panel AS (SELECT date_block_num, shop_id, item_id, CAST(COALESCE(SUM(item_cnt_day), 0) AS DOUBLE) AS item_cnt_month, AVG(item_price) AS mean_month_price FROM sales_train GROUP BY date_block_num, shop_id, item_id),
b AS (SELECT MIN(item_cnt_month) AS clo, MAX(item_cnt_month) AS chi,
             MIN(mean_month_price) AS plo, MAX(mean_month_price) AS phi FROM panel)
SELECT CAST(date_block_num AS INTEGER) AS date_block_num, shop_id, item_id,
  CASE WHEN item_cnt_month IS NULL THEN NULL WHEN chi = clo THEN 0.0 ELSE (item_cnt_month - clo) / (chi - clo) END AS item_cnt_month_scaled,
  CASE WHEN mean_month_price IS NULL THEN NULL WHEN phi = plo THEN 0.0 ELSE (mean_month_price - plo) / (phi - plo) END AS mean_month_price_scaled
FROM panel, b

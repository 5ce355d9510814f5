-- Calendar lags of an item's mean monthly units (with flags) and mean price.
WITH panel AS (SELECT date_block_num, shop_id, item_id, CAST(COALESCE(SUM(item_cnt_day), 0) AS DOUBLE) AS item_cnt_month, AVG(item_price) AS mean_month_price FROM sales_train GROUP BY date_block_num, shop_id, item_id),
im AS (SELECT item_id, date_block_num, AVG(item_cnt_month) AS cnt, AVG(mean_month_price) AS price FROM panel GROUP BY item_id, date_block_num),
il AS (SELECT m.item_id, m.date_block_num,
  l1.cnt AS c1, l2.cnt AS c2, l3.cnt AS c3, l12.cnt AS c12, l1.price AS p1, l2.price AS p2, l3.price AS p3
  FROM im m
  LEFT JOIN im l1 ON l1.item_id = m.item_id AND l1.date_block_num = m.date_block_num - 1
  LEFT JOIN im l2 ON l2.item_id = m.item_id AND l2.date_block_num = m.date_block_num - 2
  LEFT JOIN im l3 ON l3.item_id = m.item_id AND l3.date_block_num = m.date_block_num - 3
  LEFT JOIN im l12 ON l12.item_id = m.item_id AND l12.date_block_num = m.date_block_num - 12)
SELECT item_id, CAST(date_block_num AS INTEGER) AS date_block_num,
  COALESCE(c1, 0) AS item_cnt_lag_1, CAST(c1 IS NULL AS INTEGER) AS item_cnt_lag_1_nan,
  COALESCE(c2, 0) AS item_cnt_lag_2, CAST(c2 IS NULL AS INTEGER) AS item_cnt_lag_2_nan,
  COALESCE(c3, 0) AS item_cnt_lag_3, CAST(c3 IS NULL AS INTEGER) AS item_cnt_lag_3_nan,
  COALESCE(c12, 0) AS item_cnt_lag_12, CAST(c12 IS NULL AS INTEGER) AS item_cnt_lag_12_nan,
  COALESCE(p1, 0) AS item_price_lag_1, COALESCE(p2, 0) AS item_price_lag_2, COALESCE(p3, 0) AS item_price_lag_3
FROM il

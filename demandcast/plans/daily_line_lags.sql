-- Raw lines with item and category mean price and units 1 and 6 periods earlier.
WITH lines AS (SELECT s.*, i.item_category_id FROM sales_train s
               LEFT JOIN (SELECT DISTINCT item_id, item_category_id FROM item_catalog) i USING (item_id)),
im AS (SELECT item_id AS k, date_block_num, AVG(item_price) AS price, AVG(item_cnt_day) AS cnt FROM lines GROUP BY ALL),
cm AS (SELECT item_category_id AS k, date_block_num, AVG(item_price) AS price, AVG(item_cnt_day) AS cnt
       FROM lines WHERE item_category_id IS NOT NULL GROUP BY ALL)
SELECT l.date, CAST(l.date_block_num AS INTEGER) AS date_block_num, l.shop_id, l.item_id, l.item_price, l.item_cnt_day, l.loaded_at,
  COALESCE(i1.price, 0) AS item_price_lag_1, CAST(i1.price IS NULL AS INTEGER) AS item_price_lag_1_nan,
  COALESCE(c1.price, 0) AS category_price_lag_1, CAST(c1.price IS NULL AS INTEGER) AS category_price_lag_1_nan,
  COALESCE(i1.cnt, 0) AS item_cnt_lag_1, CAST(i1.cnt IS NULL AS INTEGER) AS item_cnt_lag_1_nan,
  COALESCE(c1.cnt, 0) AS category_cnt_lag_1, CAST(c1.cnt IS NULL AS INTEGER) AS category_cnt_lag_1_nan,
  COALESCE(i6.price, 0) AS item_price_lag_6, CAST(i6.price IS NULL AS INTEGER) AS item_price_lag_6_nan,
  COALESCE(c6.price, 0) AS category_price_lag_6, CAST(c6.price IS NULL AS INTEGER) AS category_price_lag_6_nan,
  COALESCE(i6.cnt, 0) AS item_cnt_lag_6, CAST(i6.cnt IS NULL AS INTEGER) AS item_cnt_lag_6_nan,
  COALESCE(c6.cnt, 0) AS category_cnt_lag_6, CAST(c6.cnt IS NULL AS INTEGER) AS category_cnt_lag_6_nan
FROM lines l
LEFT JOIN im i1 ON i1.k = l.item_id AND i1.date_block_num = l.date_block_num - 1
LEFT JOIN cm c1 ON c1.k = l.item_category_id AND c1.date_block_num = l.date_block_num - 1
LEFT JOIN im i6 ON i6.k = l.item_id AND i6.date_block_num = l.date_block_num - 6
LEFT JOIN cm c6 ON c6.k = l.item_category_id AND c6.date_block_num = l.date_block_num - 6

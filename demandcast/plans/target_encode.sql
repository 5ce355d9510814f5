-- Previous-period mean units of the shop, item and category of each panel row.
WITH panel AS (SELECT date_block_num, shop_id, item_id, CAST(COALESCE(SUM(item_cnt_day), 0) AS DOUBLE) AS item_cnt_month, AVG(item_price) AS mean_month_price FROM sales_train GROUP BY date_block_num, shop_id, item_id),
p AS (SELECT p.*, i.item_category_id FROM panel p LEFT JOIN (SELECT DISTINCT item_id, item_category_id FROM item_catalog) i USING (item_id)),
sm AS (SELECT shop_id, date_block_num, AVG(item_cnt_month) AS m FROM p GROUP BY ALL),
im AS (SELECT item_id, date_block_num, AVG(item_cnt_month) AS m FROM p GROUP BY ALL),
cm AS (SELECT item_category_id, date_block_num, AVG(item_cnt_month) AS m FROM p WHERE item_category_id IS NOT NULL GROUP BY ALL)
SELECT CAST(p.date_block_num AS INTEGER) AS date_block_num, p.shop_id, p.item_id,
  COALESCE(sm.m, 0) AS shop_id_TE, CAST(sm.m IS NULL AS INTEGER) AS shop_id_TE_NAN,
  COALESCE(im.m, 0) AS item_id_TE, CAST(im.m IS NULL AS INTEGER) AS item_id_TE_NAN,
  COALESCE(cm.m, 0) AS item_category_id_TE, CAST(cm.m IS NULL AS INTEGER) AS item_category_id_TE_NAN
FROM p
LEFT JOIN sm ON sm.shop_id = p.shop_id AND sm.date_block_num = p.date_block_num - 1
LEFT JOIN im ON im.item_id = p.item_id AND im.date_block_num = p.date_block_num - 1
LEFT JOIN cm ON cm.item_category_id = p.item_category_id AND cm.date_block_num = p.date_block_num - 1

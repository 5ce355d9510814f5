-- Item's previous-period mean units over its shop's previous-period mean units.
WITH panel AS (SELECT date_block_num, shop_id, item_id, CAST(COALESCE(SUM(item_cnt_day), 0) AS DOUBLE) AS item_cnt_month, AVG(item_price) AS mean_month_price FROM sales_train GROUP BY date_block_num, shop_id, item_id),
km AS (SELECT item_id AS k, date_block_num, AVG(item_cnt_month) AS cnt, AVG(mean_month_price) AS price FROM panel GROUP BY item_id, date_block_num),
sm AS (SELECT shop_id AS k, date_block_num, AVG(item_cnt_month) AS cnt, AVG(mean_month_price) AS price FROM panel GROUP BY shop_id, date_block_num),
j AS (SELECT p.date_block_num, p.shop_id, p.item_id,
  COALESCE(i1.cnt, 0) AS ic1, COALESCE(i2.cnt, 0) AS ic2, COALESCE(i1.price, 0) AS ip1, COALESCE(i2.price, 0) AS ip2,
  COALESCE(s1.cnt, 0) AS sc1, COALESCE(s2.cnt, 0) AS sc2, COALESCE(s1.price, 0) AS sp1, COALESCE(s2.price, 0) AS sp2
  FROM panel p
  LEFT JOIN km i1 ON i1.k = p.item_id AND i1.date_block_num = p.date_block_num - 1
  LEFT JOIN km i2 ON i2.k = p.item_id AND i2.date_block_num = p.date_block_num - 2
  LEFT JOIN sm s1 ON s1.k = p.shop_id AND s1.date_block_num = p.date_block_num - 1
  LEFT JOIN sm s2 ON s2.k = p.shop_id AND s2.date_block_num = p.date_block_num - 2)
SELECT CAST(date_block_num AS INTEGER) AS date_block_num, shop_id, item_id,
  ic1 / (sc1 + 1e-4) AS item_percent_of_shop_cnt
FROM j

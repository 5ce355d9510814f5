-- Units and lines of every combination of a period's shops and items.
WITH shops_sold AS (SELECT DISTINCT date_block_num, shop_id FROM sales_train),
items_sold AS (SELECT DISTINCT date_block_num, item_id FROM sales_train),
sold AS (SELECT date_block_num, shop_id, item_id, SUM(item_cnt_day) AS units, COUNT(*) AS n FROM sales_train GROUP BY ALL)
SELECT date_block_num, shop_id, item_id, CAST(COALESCE(units, 0) AS DOUBLE) AS item_cnt_month, COALESCE(n, 0) AS n_lines
FROM shops_sold JOIN items_sold USING (date_block_num) LEFT JOIN sold USING (date_block_num, shop_id, item_id)

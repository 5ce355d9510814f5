-- Share of raw monthly totals equal to one unit.
WITH totals AS (SELECT date_block_num, shop_id, item_id, CAST(COALESCE(SUM(item_cnt_day), 0) AS DOUBLE) AS x FROM sales_train GROUP BY date_block_num, shop_id, item_id)
SELECT COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE x = 1) AS n_equal,
       CASE WHEN COUNT(*) = 0 THEN NULL ELSE 100.0 * COUNT(*) FILTER (WHERE x = 1) / COUNT(*) END AS share_pct
FROM totals

-- 100 equal-width bins of raw monthly totals, empty bins included.
WITH totals AS (SELECT date_block_num, shop_id, item_id, CAST(COALESCE(SUM(item_cnt_day), 0) AS DOUBLE) AS x FROM sales_train GROUP BY date_block_num, shop_id, item_id),
r AS (SELECT MIN(x) AS lo, MAX(x) AS hi, (MAX(x) - MIN(x)) / 100.0 AS w FROM totals),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 1
                  ELSE LEAST(GREATEST(CAST(floor((x - r.lo) / r.w) AS INTEGER) + 1, 1), 100) END AS bin
      FROM totals, r),
c AS (SELECT bin, COUNT(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, r.lo + (g.bin - 1) * r.w AS bin_low, r.lo + g.bin * r.w AS bin_high,
       COALESCE(c.n, 0) AS n
FROM range(1, 101) g(bin) CROSS JOIN r LEFT JOIN c ON c.bin = g.bin

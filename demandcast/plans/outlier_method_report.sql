-- Bounds and rows removed by each of the five outlier rules.
WITH totals AS (SELECT date_block_num, shop_id, item_id, CAST(COALESCE(SUM(item_cnt_day), 0) AS DOUBLE) AS item_cnt_month FROM sales_train GROUP BY date_block_num, shop_id, item_id),
sigma AS (SELECT 'sigma' AS rule, AVG(item_cnt_month) - 3 * STDDEV_SAMP(item_cnt_month) AS lower, AVG(item_cnt_month) + 3 * STDDEV_SAMP(item_cnt_month) AS upper FROM totals),
q AS (SELECT QUANTILE_CONT(item_cnt_month, 0.25) AS q1, QUANTILE_CONT(item_cnt_month, 0.75) AS q3 FROM totals),
iqr AS (SELECT 'iqr' AS rule, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
mc AS (SELECT AVG(item_cnt_month) AS c FROM totals),
md AS (SELECT 'mean_deviation' AS rule, c - 3 * 1.4826e0 * AVG(ABS(item_cnt_month - c)) AS lower, c + 3 * 1.4826e0 * AVG(ABS(item_cnt_month - c)) AS upper FROM totals, mc GROUP BY c),
ec AS (SELECT AVG(item_cnt_month) AS c FROM totals WHERE item_cnt_month <> 1),
eo AS (SELECT 'excluding_ones' AS rule, ANY_VALUE(ec.c) - 3 * 1.4826e0 * AVG(ABS(item_cnt_month - ec.c)) AS lower, ANY_VALUE(ec.c) + 3 * 1.4826e0 * AVG(ABS(item_cnt_month - ec.c)) AS upper FROM ec LEFT JOIN totals ON item_cnt_month <> 1),
mdc AS (SELECT QUANTILE_CONT(item_cnt_month, 0.5) AS c FROM totals),
mcn AS (SELECT 'median_centred' AS rule, ANY_VALUE(mdc.c) - 3 * 1.4826e0 * AVG(ABS(item_cnt_month - mdc.c)) AS lower, ANY_VALUE(mdc.c) + 3 * 1.4826e0 * AVG(ABS(item_cnt_month - mdc.c)) AS upper FROM mdc LEFT JOIN totals ON item_cnt_month <> 1),
bounds AS (SELECT * FROM sigma UNION ALL SELECT * FROM iqr UNION ALL SELECT * FROM md UNION ALL SELECT * FROM eo UNION ALL SELECT * FROM mcn)
SELECT b.rule, b.lower, b.upper,
       COUNT(*) FILTER (WHERE NOT COALESCE(t.item_cnt_month BETWEEN b.lower AND b.upper, false)) AS removed,
       COUNT(*) FILTER (WHERE NOT COALESCE(t.item_cnt_month BETWEEN b.lower AND b.upper, false)) / COUNT(*) AS share_removed
FROM bounds b, totals t GROUP BY b.rule, b.lower, b.upper

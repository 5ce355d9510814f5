-- What outlier rules on line prices and daily units remove per period, with totals before and after.
WITH x AS (SELECT date_block_num, 'item_price' AS measure, item_price AS v FROM sales_train
  UNION ALL SELECT date_block_num, 'item_cnt_day', item_cnt_day FROM sales_train),
m AS (SELECT measure, AVG(v) AS c, STDDEV_SAMP(v) AS s, QUANTILE_CONT(v, 0.25) AS q1, QUANTILE_CONT(v, 0.75) AS q3 FROM x GROUP BY measure),
d AS (SELECT measure, AVG(ABS(v - c)) AS mad FROM x JOIN m USING (measure) GROUP BY measure),
b AS (SELECT measure, 'sigma' AS rule, c - 3 * s AS lower, c + 3 * s AS upper FROM m
  UNION ALL SELECT measure, 'iqr', q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1) FROM m
  UNION ALL SELECT measure, 'mean_deviation', c - 3 * 1.4826 * mad, c + 3 * 1.4826 * mad FROM m JOIN d USING (measure) WHERE measure = 'item_cnt_day')
SELECT measure, rule, date_block_num, lower, upper, COUNT(*) AS n_lines,
  COUNT(*) - COUNT(*) FILTER (v BETWEEN lower AND upper) AS removed, CAST(COALESCE(SUM(v), 0) AS DOUBLE) AS total_before,
  CAST(COALESCE(SUM(v) FILTER (v BETWEEN lower AND upper), 0) AS DOUBLE) AS total_after
FROM x JOIN b USING (measure) GROUP BY ALL

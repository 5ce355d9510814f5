-- Count, mean, sample deviation, min, interpolated quartiles and max per sales column.
WITH long AS (
  SELECT 'date_block_num' AS column_name, CAST(date_block_num AS DOUBLE) AS value FROM sales_train
  UNION ALL SELECT 'shop_id', CAST(shop_id AS DOUBLE) FROM sales_train
  UNION ALL SELECT 'item_id', CAST(item_id AS DOUBLE) FROM sales_train
  UNION ALL SELECT 'item_price', item_price FROM sales_train
  UNION ALL SELECT 'item_cnt_day', item_cnt_day FROM sales_train
)
SELECT column_name, COUNT(value) AS n, AVG(value) AS mean, STDDEV_SAMP(value) AS std,
       MIN(value) AS min, QUANTILE_CONT(value, 0.25) AS q1, QUANTILE_CONT(value, 0.5) AS median,
       QUANTILE_CONT(value, 0.75) AS q3, MAX(value) AS max
FROM long GROUP BY column_name

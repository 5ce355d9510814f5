-- Item lags from the lines that had landed when each month began.
WITH wanted AS (SELECT DISTINCT item_id, date_block_num FROM sales_train UNION SELECT DISTINCT item_id, 34 FROM forecast_grid),
cut AS (SELECT *, TIMESTAMP '2013-01-01' + to_months(CAST(date_block_num AS INTEGER)) AS cutoff FROM wanted),
pairs AS (SELECT c.item_id, c.date_block_num, c.date_block_num - s.date_block_num AS k, s.shop_id,
    SUM(s.item_cnt_day) FILTER (s.loaded_at < c.cutoff) AS units, COUNT(*) FILTER (s.loaded_at < c.cutoff) AS known,
    COUNT(*) FILTER (s.loaded_at >= c.cutoff) AS unknown
  FROM cut c JOIN sales_train s ON s.item_id = c.item_id AND c.date_block_num - s.date_block_num IN (1, 2, 3, 12) GROUP BY ALL),
lags AS (SELECT item_id, date_block_num,
    AVG(COALESCE(units, 0)) FILTER (k = 1 AND known > 0) AS l1, AVG(COALESCE(units, 0)) FILTER (k = 2 AND known > 0) AS l2,
    AVG(COALESCE(units, 0)) FILTER (k = 3 AND known > 0) AS l3, AVG(COALESCE(units, 0)) FILTER (k = 12 AND known > 0) AS l12,
    SUM(unknown) AS unknown FROM pairs GROUP BY ALL)
SELECT item_id, CAST(date_block_num AS INTEGER) AS date_block_num, COALESCE(l1, 0) AS item_cnt_lag_1, COALESCE(l2, 0) AS item_cnt_lag_2,
  COALESCE(l3, 0) AS item_cnt_lag_3, COALESCE(l12, 0) AS item_cnt_lag_12, CAST(COALESCE(unknown, 0) AS BIGINT) AS unknown_lines
FROM wanted LEFT JOIN lags USING (item_id, date_block_num)

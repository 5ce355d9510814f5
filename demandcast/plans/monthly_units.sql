-- Total units per period.
SELECT CAST(date_block_num AS INTEGER) AS date_block_num,
       CAST(COALESCE(SUM(item_cnt_day), 0) AS DOUBLE) AS units
FROM sales_train GROUP BY date_block_num

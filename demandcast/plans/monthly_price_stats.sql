-- Mean and sum of line prices per period.
SELECT CAST(date_block_num AS INTEGER) AS date_block_num, AVG(item_price) AS mean_price,
       SUM(item_price) AS price_sum
FROM sales_train GROUP BY date_block_num

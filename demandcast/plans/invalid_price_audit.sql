-- Lines with a non-positive price and the rule that drops them.
SELECT date, CAST(date_block_num AS INTEGER) AS date_block_num, shop_id, item_id, item_price, item_cnt_day,
       loaded_at, CASE WHEN item_price < 0 THEN 'negative' ELSE 'zero' END AS rule
FROM sales_train WHERE item_price <= 0

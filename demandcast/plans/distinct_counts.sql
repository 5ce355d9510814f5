-- Distinct shops and items in sales and grid, a NULL counting as one value.
SELECT 'sales_train' AS table_name, 'shop_id' AS column_name,
       COUNT(DISTINCT shop_id) + MAX(CASE WHEN shop_id IS NULL THEN 1 ELSE 0 END) AS n_distinct FROM sales_train
UNION ALL SELECT 'sales_train', 'item_id', COUNT(DISTINCT item_id) + MAX(CASE WHEN item_id IS NULL THEN 1 ELSE 0 END) FROM sales_train
UNION ALL SELECT 'forecast_grid', 'shop_id', COUNT(DISTINCT shop_id) + MAX(CASE WHEN shop_id IS NULL THEN 1 ELSE 0 END) FROM forecast_grid
UNION ALL SELECT 'forecast_grid', 'item_id', COUNT(DISTINCT item_id) + MAX(CASE WHEN item_id IS NULL THEN 1 ELSE 0 END) FROM forecast_grid

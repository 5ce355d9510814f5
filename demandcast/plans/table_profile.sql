-- Row count, type and non-null count of every column of the five main tables.
SELECT 'sales_train' AS table_name, c.column_name, c.data_type, n.n_rows, c.non_null
FROM (SELECT COUNT(*) AS n_rows FROM sales_train) n,
     (SELECT 'date' AS column_name, 'string' AS data_type, COUNT(date) AS non_null FROM sales_train
      UNION ALL SELECT 'date_block_num', 'int', COUNT(date_block_num) FROM sales_train
      UNION ALL SELECT 'shop_id', 'bigint', COUNT(shop_id) FROM sales_train
      UNION ALL SELECT 'item_id', 'bigint', COUNT(item_id) FROM sales_train
      UNION ALL SELECT 'item_price', 'double', COUNT(item_price) FROM sales_train
      UNION ALL SELECT 'item_cnt_day', 'double', COUNT(item_cnt_day) FROM sales_train
      UNION ALL SELECT 'loaded_at', 'timestamp', COUNT(loaded_at) FROM sales_train) c
UNION ALL
SELECT 'item_catalog', c.column_name, c.data_type, n.n_rows, c.non_null
FROM (SELECT COUNT(*) AS n_rows FROM item_catalog) n,
     (SELECT 'item_name' AS column_name, 'string' AS data_type, COUNT(item_name) AS non_null FROM item_catalog
      UNION ALL SELECT 'item_id', 'bigint', COUNT(item_id) FROM item_catalog
      UNION ALL SELECT 'item_category_id', 'bigint', COUNT(item_category_id) FROM item_catalog) c
UNION ALL
SELECT 'item_categories', c.column_name, c.data_type, n.n_rows, c.non_null
FROM (SELECT COUNT(*) AS n_rows FROM item_categories) n,
     (SELECT 'item_category_name' AS column_name, 'string' AS data_type, COUNT(item_category_name) AS non_null FROM item_categories
      UNION ALL SELECT 'item_category_id', 'bigint', COUNT(item_category_id) FROM item_categories) c
UNION ALL
SELECT 'shops', c.column_name, c.data_type, n.n_rows, c.non_null
FROM (SELECT COUNT(*) AS n_rows FROM shops) n,
     (SELECT 'shop_name' AS column_name, 'string' AS data_type, COUNT(shop_name) AS non_null FROM shops
      UNION ALL SELECT 'shop_id', 'bigint', COUNT(shop_id) FROM shops) c
UNION ALL
SELECT 'forecast_grid', c.column_name, c.data_type, n.n_rows, c.non_null
FROM (SELECT COUNT(*) AS n_rows FROM forecast_grid) n,
     (SELECT 'ID' AS column_name, 'bigint' AS data_type, COUNT(ID) AS non_null FROM forecast_grid
      UNION ALL SELECT 'shop_id', 'bigint', COUNT(shop_id) FROM forecast_grid
      UNION ALL SELECT 'item_id', 'bigint', COUNT(item_id) FROM forecast_grid) c

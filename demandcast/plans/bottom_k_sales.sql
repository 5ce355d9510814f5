-- The five bottommost daily lines by units, with item and category names.
WITH items AS (SELECT DISTINCT item_id, item_name, item_category_id FROM item_catalog),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY item_cnt_day ASC, date_block_num, shop_id, item_id,
                                        item_price ASC NULLS LAST, date ASC NULLS LAST, loaded_at) AS rn
  FROM sales_train WHERE item_cnt_day IS NOT NULL
)
SELECT CAST(r.rn AS INTEGER) AS rank, r.date, CAST(r.date_block_num AS INTEGER) AS date_block_num, r.shop_id,
       r.item_id, r.item_price, r.item_cnt_day, i.item_name, c.item_category_name
FROM ranked r LEFT JOIN items i USING (item_id) LEFT JOIN item_categories c ON c.item_category_id = i.item_category_id
WHERE r.rn <= 5

-- Parent group of each category and its dense code.
WITH g AS (SELECT item_category_id,
                  CASE WHEN position(' - ' IN item_category_name) > 0
                       THEN substring(item_category_name, 1, position(' - ' IN item_category_name) - 1)
                       ELSE item_category_name END AS sub_category
           FROM item_categories),
codes AS (SELECT sub_category, CAST(row_number() OVER (ORDER BY sub_category COLLATE "binary") - 1 AS INTEGER) AS sub_category_encoded
          FROM (SELECT DISTINCT sub_category FROM g))
SELECT g.item_category_id, g.sub_category, c.sub_category_encoded FROM g JOIN codes c USING (sub_category)

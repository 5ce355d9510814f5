-- Clean monthly panel of the basic profile.
WITH RECURSIVE
verdict_pairs AS (
  SELECT v.id_1, v.id_2, v.choice, s1.shop_name AS a, s2.shop_name AS b
  FROM match_verdicts v
  LEFT JOIN shops s1 ON s1.shop_id = v.id_1
  LEFT JOIN shops s2 ON s2.shop_id = v.id_2
),
-- LCS by dynamic programming, one recursion step per character of a;
-- row[j + 1] is the LCS of a[1..i] and b[1..j].
dp(id_1, id_2, i, prev) AS (
  SELECT id_1, id_2, 0, list_transform(range(length(b) + 1), lambda x: 0)
  FROM verdict_pairs WHERE a IS NOT NULL AND b IS NOT NULL
  UNION ALL
  SELECT d.id_1, d.id_2, d.i + 1,
         [0] || list_transform(range(1, length(p.b) + 1), lambda j:
           list_max(list_transform(range(1, j + 1), lambda q:
             greatest(d.prev[q + 1],
                      CASE WHEN substring(p.a, d.i + 1, 1) = substring(p.b, q, 1)
                           THEN d.prev[q] + 1 ELSE 0 END))))
  FROM dp d JOIN verdict_pairs p ON p.id_1 = d.id_1 AND p.id_2 = d.id_2
  WHERE d.i < length(p.a)
),
scored AS (
  SELECT p.id_1, p.id_2, p.choice,
         CASE WHEN p.a IS NULL OR p.b IS NULL THEN NULL
              WHEN length(p.a) + length(p.b) = 0 THEN 100.0
              ELSE 200.0 * d.prev[length(p.b) + 1] / (length(p.a) + length(p.b)) END AS similarity
  FROM verdict_pairs p
  LEFT JOIN dp d ON d.id_1 = p.id_1 AND d.id_2 = p.id_2 AND d.i = length(p.a)
),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY similarity DESC NULLS LAST, id_1) AS rk FROM scored
),
stop AS (SELECT min(rk) AS stop_rk FROM ordered WHERE choice = 4),
mapping AS (
  SELECT wrong_id, arg_max(right_id, rk) AS right_id
  FROM (SELECT CASE choice WHEN 1 THEN id_2 WHEN 2 THEN id_1 END AS wrong_id,
               CASE choice WHEN 1 THEN id_1 WHEN 2 THEN id_2 END AS right_id, rk
        FROM ordered, stop WHERE stop_rk IS NULL OR rk < stop_rk)
  WHERE wrong_id IS NOT NULL
  GROUP BY wrong_id
),
survivors AS (
  SELECT shop_id AS old_id, shop_name, row_number() OVER (ORDER BY shop_id) - 1 AS new_id
  FROM shops WHERE shop_id NOT IN (SELECT wrong_id FROM mapping)
),
rekey AS (
  SELECT old_id, new_id FROM survivors
  UNION ALL
  SELECT m.wrong_id, s.new_id FROM mapping m LEFT JOIN survivors s ON s.old_id = m.right_id
),
sales AS (
  SELECT s.date_block_num, COALESCE(r.new_id, s.shop_id) AS shop_id, s.item_id, s.item_cnt_day
  FROM sales_train s LEFT JOIN rekey r ON r.old_id = s.shop_id
  WHERE NOT COALESCE(s.item_price < 0, false)
),
items AS (SELECT DISTINCT item_id, item_category_id FROM item_catalog),
panel AS (
  SELECT date_block_num, shop_id, item_id, COALESCE(SUM(item_cnt_day), 0) AS item_cnt_month
  FROM sales GROUP BY date_block_num, shop_id, item_id
),
c AS (SELECT AVG(item_cnt_month) AS c FROM panel WHERE item_cnt_month <> 1),
d AS (SELECT 1.4826e0 * AVG(ABS(item_cnt_month - c)) AS d FROM panel, c WHERE item_cnt_month <> 1)
SELECT CAST(p.date_block_num AS INTEGER) AS date_block_num, p.shop_id, p.item_id,
       CAST(p.item_cnt_month AS DOUBLE) AS item_cnt_month, i.item_category_id,
       CAST(p.date_block_num % 12 + 1 AS INTEGER) AS month
FROM panel p LEFT JOIN items i ON i.item_id = p.item_id, c, d
WHERE p.item_cnt_month BETWEEN c.c - 3 * d.d AND c.c + 3 * d.d

-- For each category, the most similar later name scoring at least 80.
WITH RECURSIVE
pairs AS (
  SELECT l.item_category_id AS id_1, r.item_category_id AS id_2, l.item_category_name AS a, r.item_category_name AS b
  FROM item_categories l JOIN item_categories r ON l.item_category_id < r.item_category_id
),
dp(id_1, id_2, i, prev) AS (
  SELECT id_1, id_2, 0, list_transform(range(length(b) + 1), lambda x: 0) FROM pairs
  UNION ALL
  SELECT d.id_1, d.id_2, d.i + 1,
         [0] || list_transform(range(1, length(p.b) + 1), lambda j:
           list_max(list_transform(range(1, j + 1), lambda q:
             greatest(d.prev[q + 1],
                      CASE WHEN substring(p.a, d.i + 1, 1) = substring(p.b, q, 1)
                           THEN d.prev[q] + 1 ELSE 0 END))))
  FROM dp d JOIN pairs p ON p.id_1 = d.id_1 AND p.id_2 = d.id_2
  WHERE d.i < length(p.a)
),
scored AS (
  SELECT p.id_1, p.id_2, p.a AS original_1, p.b AS original_2,
         CASE WHEN length(p.a) + length(p.b) = 0 THEN 100.0
              ELSE 200.0 * d.prev[length(p.b) + 1] / (length(p.a) + length(p.b)) END AS similarity
  FROM pairs p JOIN dp d ON d.id_1 = p.id_1 AND d.id_2 = p.id_2 AND d.i = length(p.a)
)
SELECT id_1, id_2, original_1, original_2, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY id_1 ORDER BY similarity DESC, id_2) AS rn FROM scored)
WHERE rn = 1 AND similarity >= 80

-- Units per calendar year and day of year over validly dated lines.
WITH lines AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN try_strptime(date, '%d.%m.%Y')::DATE END AS sale_date FROM sales_train)
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(dayofyear(sale_date) AS INTEGER) AS day_of_year,
       CAST(COALESCE(SUM(item_cnt_day), 0) AS DOUBLE) AS units
FROM lines WHERE sale_date IS NOT NULL GROUP BY 1, 2

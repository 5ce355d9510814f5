-- Mean of daily unit totals per year and weekday.
WITH lines AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN try_strptime(date, '%d.%m.%Y')::DATE END AS sale_date FROM sales_train),
daily AS (SELECT sale_date, COALESCE(SUM(item_cnt_day), 0) AS units FROM lines
          WHERE sale_date IS NOT NULL GROUP BY sale_date)
SELECT CAST(year(sale_date) AS INTEGER) AS year, dayname(sale_date) AS weekday,
       CAST(isodow(sale_date) AS INTEGER) AS weekday_order, AVG(units) AS mean_units, COUNT(*) AS n_days
FROM daily GROUP BY 1, 2, 3

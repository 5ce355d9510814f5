-- Calendar attributes of each distinct validly written sale day.
WITH days AS (SELECT DISTINCT date FROM sales_train),
parsed AS (SELECT date, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                             THEN try_strptime(date, '%d.%m.%Y')::DATE END AS sale_date FROM days)
SELECT date, sale_date, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(dayofyear(sale_date) AS INTEGER) AS day_of_year, dayname(sale_date) AS weekday_name,
       CAST(isodow(sale_date) AS INTEGER) AS weekday_order, monthname(sale_date) AS month_name
FROM parsed WHERE sale_date IS NOT NULL

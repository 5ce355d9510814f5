-- Arrival delay of validly dated lines per period.
WITH lines AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN try_strptime(date, '%d.%m.%Y')::DATE END AS sale_date FROM sales_train),
d AS (SELECT date_block_num,
             CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(sale_date AS TIMESTAMP))) / 86400000000.0) AS BIGINT) AS delay_days
      FROM lines WHERE sale_date IS NOT NULL)
SELECT CAST(date_block_num AS INTEGER) AS date_block_num, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE delay_days > 3) AS n_late, MAX(delay_days) AS max_delay_days,
       COUNT(*) FILTER (WHERE delay_days > 3) / COUNT(*) AS share_late
FROM d GROUP BY date_block_num

-- Sample standard deviation of purchases per two-character hour key.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
SELECT substring(time, 1, 2) AS time_split, STDDEV_SAMP(price) AS stddev_price
FROM purchases
GROUP BY 1

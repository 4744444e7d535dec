-- Average purchase per hour of day over typed purchases.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
SELECT hour, AVG(price) AS avg_price, COUNT(price) AS purchases
FROM (SELECT CASE WHEN regexp_full_match(split_part(time, ':', 1), '[0-9]+') THEN TRY_CAST(split_part(time, ':', 1) AS BIGINT) END AS hour, price FROM purchases)
GROUP BY hour

-- Purchases, revenue and mean purchase per store and hour of day.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
SELECT place, hour, COUNT(price) AS purchases, SUM(price) AS revenue, AVG(price) AS avg_price
FROM (SELECT regexp_replace(place, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS place, CASE WHEN regexp_full_match(split_part(time, ':', 1), '[0-9]+') THEN TRY_CAST(split_part(time, ':', 1) AS BIGINT) END AS hour, price FROM purchases)
GROUP BY place, hour

-- Total revenue per trimmed store.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
SELECT regexp_replace(place, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS place, SUM(price) AS revenue
FROM purchases
GROUP BY 1

-- Store revenue as exact sums of prices rounded to cents.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
SELECT regexp_replace(place, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS place, CAST(SUM(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(18, 2))) AS DECIMAL(28, 2)) AS revenue
FROM purchases
GROUP BY 1

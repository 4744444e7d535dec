-- Store revenue handover rows from typed purchases.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
SELECT place, revenue
FROM (SELECT regexp_replace(place, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS place, SUM(price) AS revenue FROM purchases GROUP BY 1)
WHERE place IS NOT NULL AND revenue IS NOT NULL

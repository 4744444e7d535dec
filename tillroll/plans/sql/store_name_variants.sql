-- Raw store spellings that share a trimmed store name.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
WITH s AS (
    SELECT place AS raw_place, regexp_replace(place, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed, COUNT(*) AS rows
    FROM purchases WHERE place IS NOT NULL GROUP BY place
)
SELECT raw_place, trimmed, rows, spellings
FROM (SELECT *, COUNT(*) OVER (PARTITION BY trimmed) AS spellings FROM s)
WHERE spellings >= 2

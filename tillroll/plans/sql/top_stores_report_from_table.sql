-- Top-ten store report lines from typed purchases.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
WITH r AS (
    SELECT regexp_replace(place, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS place, SUM(price) AS revenue FROM purchases GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, place ASC) AS INTEGER) AS rank, place, revenue, regexp_replace(replace(format('{:,.2f}', revenue), ',', ''''), '^(-?)0\.', '\1.') AS amount
FROM r WHERE revenue IS NOT NULL AND place IS NOT NULL
ORDER BY rank LIMIT 10

-- All stores numbered from lowest to highest revenue.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
WITH r AS (
    SELECT regexp_replace(place, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS place, SUM(price) AS revenue FROM purchases GROUP BY 1
)
SELECT row_number() OVER (ORDER BY revenue ASC NULLS LAST, place ASC NULLS LAST) AS position, place, revenue
FROM r

-- Hourly average report lines from typed purchases.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
SELECT hour, 'Stunde: ' || CAST(hour AS VARCHAR) AS label, AVG(price) AS avg_price, regexp_replace(replace(format('{:,.2f}', AVG(price)), ',', ''''), '^(-?)0\.', '\1.') AS amount
FROM (SELECT CASE WHEN regexp_full_match(split_part(time, ':', 1), '[0-9]+') THEN TRY_CAST(split_part(time, ':', 1) AS BIGINT) END AS hour, price FROM purchases)
WHERE hour IS NOT NULL AND price IS NOT NULL
GROUP BY hour

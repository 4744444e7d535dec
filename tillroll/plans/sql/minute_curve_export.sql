-- Per-minute curve over priced rows with a clock time.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
SELECT minute_of_day, MIN(time_decimal) AS time_decimal, AVG(price) AS avg_price, COUNT(price) AS purchases
FROM (SELECT CASE WHEN regexp_full_match(time, '([0-9]+):([0-9]+)(:[0-9]+)?') THEN TRY_CAST(regexp_extract(time, '^([0-9]+):', 1) AS BIGINT) * 60 + TRY_CAST(regexp_extract(time, '^[0-9]+:([0-9]+)', 1) AS BIGINT) END AS minute_of_day, CASE WHEN regexp_full_match(time, '([0-9]+):([0-9]+)(:[0-9]+)?') THEN TRY_CAST(regexp_extract(time, '^([0-9]+):', 1) AS BIGINT) + TRY_CAST(regexp_extract(time, '^[0-9]+:([0-9]+)', 1) AS BIGINT) / CAST(60 AS DOUBLE) END AS time_decimal, price FROM purchases WHERE price IS NOT NULL)
WHERE minute_of_day IS NOT NULL
GROUP BY minute_of_day

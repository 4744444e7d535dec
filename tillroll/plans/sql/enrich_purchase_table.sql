-- Typed purchases with the hour key and decimal time of day.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
SELECT date, time, place, type, price, payment_type, substring(time, 1, 2) AS time_split, CASE WHEN regexp_full_match(time, '([0-9]+):([0-9]+)(:[0-9]+)?') THEN TRY_CAST(regexp_extract(time, '^([0-9]+):', 1) AS BIGINT) + TRY_CAST(regexp_extract(time, '^[0-9]+:([0-9]+)', 1) AS BIGINT) / CAST(60 AS DOUBLE) END AS time_decimal
FROM purchases

-- Mean purchase time and amount per hour key, in key order.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
SELECT time_split, CAST(SUM(minute) AS DOUBLE) / NULLIF(CAST(60 AS DOUBLE) * COUNT(minute), 0) AS avg_time_decimal, AVG(price) AS avg_price
FROM (SELECT substring(time, 1, 2) AS time_split, CASE WHEN regexp_full_match(time, '([0-9]+):([0-9]+)(:[0-9]+)?') THEN TRY_CAST(regexp_extract(time, '^([0-9]+):', 1) AS BIGINT) * 60 + TRY_CAST(regexp_extract(time, '^[0-9]+:([0-9]+)', 1) AS BIGINT) END AS minute, price FROM purchases)
GROUP BY time_split
ORDER BY time_split NULLS LAST

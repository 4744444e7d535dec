-- Average purchase per hour of day from exact cent sums.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
SELECT hour, CAST(SUM(cents) AS DECIMAL(28, 2)) AS total, COUNT(cents) AS purchases,
    CAST(SUM(cents) AS DOUBLE) / NULLIF(COUNT(cents), 0) AS avg_price
FROM (SELECT CASE WHEN regexp_full_match(split_part(time, ':', 1), '[0-9]+') THEN TRY_CAST(split_part(time, ':', 1) AS BIGINT) END AS hour, TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(18, 2)) AS cents FROM purchases)
GROUP BY hour

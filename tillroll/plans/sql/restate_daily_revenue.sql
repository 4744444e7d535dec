-- Revenue of each store and purchase day as known after each day of files.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
WITH l AS (
  SELECT received_at, string_split(line, chr(9)) AS f FROM purchase_lines
), good AS (
  SELECT received_at, f[1] AS date, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS place, CAST(f[5] AS DOUBLE) AS price
  FROM l WHERE len(f) >= 5 AND regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
), days AS (
  SELECT place, CASE
    WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date AS DATE)
    WHEN regexp_full_match(date, '\d{2}\.\d{2}\.\d{4}') THEN TRY_CAST(date[7:10] || '-' || date[4:5] || '-' || date[1:2] AS DATE)
  END AS purchase_date, CAST(received_at AS DATE) AS received_date, price FROM good
), added AS (
  SELECT place, purchase_date, received_date, COUNT(*) AS added_purchases, SUM(price) AS added_revenue
  FROM days WHERE purchase_date IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(SUM(added_purchases) OVER w AS BIGINT) AS purchases, SUM(added_revenue) OVER w AS revenue
FROM added WINDOW w AS (PARTITION BY place, purchase_date ORDER BY received_date)

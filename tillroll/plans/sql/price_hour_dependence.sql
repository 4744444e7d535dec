-- One-way analysis of variance of the price by hour of day.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
WITH p AS (
  SELECT CAST(regexp_extract(time, '^([0-9]+):', 1) AS BIGINT) AS hour, price
  FROM purchases WHERE price IS NOT NULL AND regexp_matches(time, '^0*[0-9]{1,2}:')
), h AS (
  SELECT *, AVG(price) OVER (PARTITION BY hour) AS own, AVG(price) OVER () AS overall FROM p WHERE hour <= 23
), s AS (
  SELECT COUNT(*) AS n, COUNT(DISTINCT hour) AS k, MIN(own) AS low, MAX(own) AS high,
    SUM((own - overall) ^ 2) AS b, SUM((price - own) ^ 2) AS w
  FROM h
)
SELECT n AS purchases, k AS hours, low AS lowest_avg_price, high AS highest_avg_price,
  b / NULLIF(b + w, 0) AS explained_share,
  CASE WHEN k > 1 AND n > k AND w > 0 THEN (b / (k - 1)) / (w / (n - k)) END AS f_statistic
FROM s

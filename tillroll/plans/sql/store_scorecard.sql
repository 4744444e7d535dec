-- One line for each store: revenue, rank, refunds, busiest hour and best-selling product group.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
WITH p AS (
  SELECT regexp_replace(place, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS place, type,
    CAST(CAST(price AS VARCHAR) AS DECIMAL(18, 2)) AS amount,
    TRY_CAST(regexp_extract(time, '^([0-9]+):', 1) AS BIGINT) AS hour
  FROM purchases WHERE place IS NOT NULL AND price IS NOT NULL
), s AS (
  SELECT place, SUM(amount) AS revenue, COUNT(*) AS purchases, SUM(CASE WHEN amount < 0 THEN amount ELSE 0 END) AS refunds
  FROM p GROUP BY place
), h AS (
  SELECT place, hour, row_number() OVER (PARTITION BY place ORDER BY COUNT(*) DESC, hour) AS n
  FROM p WHERE hour IS NOT NULL GROUP BY place, hour
), t AS (
  SELECT place, type, row_number() OVER (PARTITION BY place ORDER BY SUM(amount) DESC, type) AS n
  FROM p WHERE type IS NOT NULL GROUP BY place, type
)
SELECT s.place, row_number() OVER (ORDER BY s.revenue DESC, s.place) AS rank, CAST(s.revenue AS DECIMAL(28, 2)) AS revenue,
  s.purchases, CAST(s.refunds AS DECIMAL(28, 2)) AS refunds, h.hour AS busiest_hour, t.type AS top_type
FROM s LEFT JOIN h ON h.place = s.place AND h.n = 1 LEFT JOIN t ON t.place = s.place AND t.n = 1

-- The log's revenue per store against the handover's.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
WITH l AS (
  SELECT received_at, string_split(line, chr(9)) AS f FROM purchase_lines
), good AS (
  SELECT received_at, f[1] AS date, regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS place, CAST(f[5] AS DOUBLE) AS price
  FROM l WHERE len(f) >= 5 AND regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
), ours AS (
  SELECT place, SUM(price) AS revenue FROM good GROUP BY place
), theirs AS (
  SELECT regexp_replace(split_part(line, chr(9), 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS place, SUM(CAST(split_part(line, chr(9), 2) AS DOUBLE)) AS revenue
  FROM revenue_lines GROUP BY 1
)
SELECT COALESCE(o.place, t.place) AS place, o.revenue AS log_revenue, t.revenue AS handover_revenue,
  CASE WHEN t.place IS NULL THEN 'only_log' WHEN o.place IS NULL THEN 'only_handover'
    WHEN ABS(o.revenue - t.revenue) < 0.01 THEN 'equal' ELSE 'different' END AS status
FROM ours o FULL JOIN theirs t ON o.place = t.place

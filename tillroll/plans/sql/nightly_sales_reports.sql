-- Every nightly edition of the hourly average and top-ten store reports.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
WITH l AS (
  SELECT CAST(received_at AS DATE) AS night, string_split(line, chr(9)) AS f FROM purchase_lines
), good AS (
  SELECT night, CAST(string_split(f[2], ':')[1] AS BIGINT) AS hour,
    regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS place, CAST(CAST(f[5] AS DOUBLE) AS DECIMAL(38, 10)) AS price
  FROM l WHERE len(f) >= 5 AND regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND regexp_matches(f[2], '^[0-9]+:')
), e AS (SELECT DISTINCT night AS edition FROM l),
so_far AS (SELECT edition, hour, place, price FROM e JOIN good ON good.night <= e.edition),
ranked AS (
  SELECT edition, place, SUM(price) AS revenue, row_number() OVER (PARTITION BY edition ORDER BY SUM(price) DESC, place) AS position
  FROM so_far GROUP BY edition, place
)
SELECT edition, 'hourly_average' AS report, hour AS position, NULL AS place, CAST(SUM(price) AS DOUBLE) / COUNT(*) AS value
FROM so_far GROUP BY edition, hour
UNION ALL
SELECT edition, 'top_stores', position, place, CAST(revenue AS DOUBLE) FROM ranked WHERE position <= 10

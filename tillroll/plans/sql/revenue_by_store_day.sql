-- Priced purchases and revenue per trimmed store and calendar day.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
SELECT regexp_replace(place, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS place,
  CASE
    WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date AS DATE)
    WHEN regexp_full_match(date, '\d{2}\.\d{2}\.\d{4}') THEN TRY_CAST(date[7:10] || '-' || date[4:5] || '-' || date[1:2] AS DATE)
  END AS day,
  COUNT(price) AS purchases, SUM(price) AS revenue
FROM purchases
GROUP BY 1, 2

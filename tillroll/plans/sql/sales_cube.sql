-- Sales by month, product group and way of payment, with all subtotals.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
WITH p AS (
  SELECT *, CAST(date_trunc('month', CASE
    WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date AS DATE)
    WHEN regexp_full_match(date, '\d{2}\.\d{2}\.\d{4}') THEN TRY_CAST(date[7:10] || '-' || date[4:5] || '-' || date[1:2] AS DATE)
  END) AS DATE) AS month FROM purchases
)
SELECT month, type, payment_type,
  GROUPING(month) = 1 AS all_months, GROUPING(type) = 1 AS all_types, GROUPING(payment_type) = 1 AS all_payments,
  COUNT(price) AS purchases, SUM(price) AS revenue
FROM p GROUP BY CUBE (month, type, payment_type)

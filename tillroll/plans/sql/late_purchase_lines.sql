-- Lines dated before the day that their file's folders name.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
WITH parts AS (
  SELECT file_name, line_no, split_part(line, chr(9), 1) AS date,
    regexp_extract(file_name, '(?:^|/)(\d{4}/\d{2}/\d{2})/[^/]*$', 1) AS folders
  FROM purchase_lines
), days AS (
  SELECT file_name, line_no, TRY_CAST(replace(folders, '/', '-') AS DATE) AS file_day,
    CASE
      WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date AS DATE)
      WHEN regexp_full_match(date, '\d{2}\.\d{2}\.\d{4}') THEN TRY_CAST(date[7:10] || '-' || date[4:5] || '-' || date[1:2] AS DATE)
    END AS purchase_date
  FROM parts
)
SELECT file_name, line_no, file_day, purchase_date, CAST(date_diff('day', purchase_date, file_day) AS INTEGER) AS days_late
FROM days
WHERE purchase_date < file_day

-- Trimmed stores on more than one handover line.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
WITH h AS (
    SELECT file_name, line_no, string_split(line, chr(9)) AS f FROM revenue_lines
), rows AS (
    SELECT file_name, line_no, f[1] AS place, CAST(f[2] AS DOUBLE) AS revenue FROM h
)
SELECT regexp_replace(place, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS place, COUNT(*) AS lines, COUNT(DISTINCT file_name) AS files, COUNT(DISTINCT rows.place) AS spellings,
    MAX(revenue) AS max_revenue, MIN(revenue) AS min_revenue
FROM rows GROUP BY 1 HAVING COUNT(*) >= 2

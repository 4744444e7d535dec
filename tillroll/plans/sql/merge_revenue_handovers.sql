-- Handover lines added up per store text.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
WITH h AS (
    SELECT file_name, line_no, string_split(line, chr(9)) AS f FROM revenue_lines
), rows AS (
    SELECT file_name, line_no, f[1] AS place, CAST(f[2] AS DOUBLE) AS revenue FROM h
)
SELECT place, SUM(revenue) AS revenue, COUNT(*) AS lines, COUNT(DISTINCT file_name) AS files
FROM rows GROUP BY place

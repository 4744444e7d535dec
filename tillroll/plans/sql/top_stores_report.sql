-- Ten highest handover lines, ranked without re-summing.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
WITH h AS (
    SELECT file_name, line_no, string_split(line, chr(9)) AS f FROM revenue_lines
), rows AS (
    SELECT file_name, line_no, f[1] AS place, CAST(f[2] AS DOUBLE) AS revenue FROM h
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, place ASC) AS INTEGER) AS rank, place, revenue, regexp_replace(replace(format('{:,.2f}', revenue), ',', ''''), '^(-?)0\.', '\1.') AS amount
FROM rows ORDER BY rank LIMIT 10

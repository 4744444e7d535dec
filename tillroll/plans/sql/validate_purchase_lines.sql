-- Per raw file: line counts by validation outcome and repeated lines.
-- DuckDB over the tables purchases, purchase_lines and revenue_lines.
WITH l AS (
    SELECT file_name, line_no, received_at, line, string_split(line, chr(9)) AS f FROM purchase_lines
), checked AS (
    SELECT *,
        CASE WHEN length(line) = 0 THEN 'empty'
         WHEN len(f) < 5 THEN 'too_few_fields'
         WHEN NOT regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'bad_price'
         WHEN NOT regexp_matches(f[2], '^[0-9]+:') THEN 'bad_time'
        END AS reason
    FROM l
), good AS (
    SELECT file_name, line_no, received_at, f[1] AS date, f[2] AS time, f[3] AS place, f[4] AS type,
        CAST(f[5] AS DOUBLE) AS price, f[6] AS payment_type
    FROM checked WHERE reason IS NULL
)
SELECT file_name, MAX(received_at) AS received_at, COUNT(*) AS lines,
    COUNT(*) FILTER (WHERE reason IS NULL) AS good,
    COUNT(*) FILTER (WHERE reason = 'empty') AS empty,
    COUNT(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
    COUNT(*) FILTER (WHERE reason = 'bad_price') AS bad_price,
    COUNT(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
    COUNT(*) - COUNT(DISTINCT line) AS repeated
FROM checked
GROUP BY file_name

-- Hourly average report lines from the raw log, malformed lines skipped.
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
SELECT 'Stunde: ' || CAST(hour AS VARCHAR) AS label, hour, AVG(price) AS avg_price, regexp_replace(replace(format('{:,.2f}', AVG(price)), ',', ''''), '^(-?)0\.', '\1.') AS amount
FROM (SELECT CAST(regexp_extract(time, '^([0-9]+):', 1) AS BIGINT) AS hour, price FROM good)
GROUP BY hour

WITH parsed AS (
    SELECT *, if(json_valid(line_text), line_text, 'null')::JSON AS doc FROM landing_lines
),
classified AS (
    SELECT
        *,
        CASE
            WHEN trim(line_text, ' ' || chr(9)) = '' THEN 'blank'
            WHEN json_type(doc) <> 'OBJECT' THEN 'broken'
            WHEN (doc ->> 'event_timestamp') IS NOT NULL
                AND try_cast(doc ->> 'event_timestamp' AS TIMESTAMPTZ) IS NULL THEN 'mistyped'
            WHEN (doc ->> 'departure_date') IS NOT NULL
                AND try_strptime(doc ->> 'departure_date', '%Y-%m-%d') IS NULL THEN 'mistyped'
            WHEN (doc ->> 'passenger_count') IS NOT NULL AND (
                json_type(doc, '$.passenger_count') NOT IN ('BIGINT', 'UBIGINT')
                OR try_cast(doc ->> 'passenger_count' AS INT) IS NULL
            ) THEN 'mistyped'
            WHEN (doc ->> 'amount') IS NOT NULL
                AND try_cast(doc ->> 'amount' AS DECIMAL(10, 2)) IS NULL THEN 'mistyped'
            ELSE 'readable'
        END AS kind
    FROM parsed
)
SELECT
    source_file,
    count(*) AS line_count,
    count(*) FILTER (kind = 'blank') AS blank_lines,
    count(*) FILTER (kind = 'broken') AS broken_lines,
    count(*) FILTER (kind = 'mistyped') AS mistyped_lines,
    count(*) FILTER (kind = 'readable') AS readable_lines,
    min(line_number) FILTER (kind IN ('broken', 'mistyped')) AS first_bad_line
FROM classified
GROUP BY source_file

WITH keys (attempt, value, copies) AS (
    SELECT 2, event_id, count(*) FROM bronze_events GROUP BY event_id
    UNION ALL
    SELECT 3, booking_id, count(*) FROM silver_events GROUP BY booking_id
    UNION ALL
    SELECT 4, event_id, count(*) FROM silver_events GROUP BY event_id
),
attempts (attempt, source_table, key_column) AS (
    VALUES
        (2, 'bronze_events', 'event_id'),
        (3, 'silver_events', 'booking_id'),
        (4, 'silver_events', 'event_id')
)
SELECT
    attempt,
    source_table,
    key_column,
    coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_key_rows,
    count(value) FILTER (copies > 1) AS repeated_keys,
    CASE
        WHEN null_key_rows > 0 THEN 'NULL_KEY'
        WHEN repeated_keys > 0 THEN 'REPEATED_KEY'
        ELSE 'CREATED'
    END AS outcome,
    if(outcome = 'CREATED', coalesce(sum(copies), 0), NULL)::BIGINT AS target_rows
FROM attempts LEFT JOIN keys USING (attempt)
GROUP BY attempt, source_table, key_column
UNION ALL
SELECT 1, 'bronze_events', 'quarantine_id', NULL, NULL, 'MISSING_KEY', NULL

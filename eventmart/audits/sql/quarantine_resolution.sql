WITH rejected AS (
    SELECT event_id, count(*) AS invalid_rows, max(_ingested_at) AS last_invalid_at
    FROM invalid
    WHERE event_id <> ''
    GROUP BY event_id
),
corrected AS (
    SELECT
        *,
        (
            SELECT min(_ingested_at) FROM valid
            WHERE valid.event_id = rejected.event_id AND _ingested_at >= last_invalid_at
        ) AS corrected_at
    FROM rejected
)
SELECT
    *,
    CASE
        WHEN corrected_at IS NOT NULL THEN 'CORRECTED'
        WHEN event_id IN (SELECT event_id FROM valid UNION SELECT event_id FROM silver_events)
            THEN 'VALID_EARLIER'
        ELSE 'MISSING'
    END AS status
FROM corrected

WITH new_silver AS (
    SELECT * FROM deduplicated
    UNION ALL
    SELECT * FROM silver_events ANTI JOIN deduplicated USING (event_id)
),
latest AS (
    FROM new_silver
    QUALIFY 1 = row_number() OVER (
        PARTITION BY booking_id ORDER BY event_timestamp DESC, _ingested_at DESC, event_id DESC
    )
),
expired AS (
    SELECT booking_id FROM latest WHERE departure_date < DATE '2025-08-01'
    UNION
    SELECT booking_id
    FROM fact_booking ANTI JOIN latest USING (booking_id)
    GROUP BY booking_id
    HAVING bool_and(coalesce(date_key < 20250801, false))
),
layers AS (
    SELECT 'bronze' AS table_name, booking_id, event_id FROM normalized
    UNION ALL
    SELECT 'silver', booking_id, event_id FROM new_silver
    UNION ALL
    SELECT 'quarantine', max(booking_id), max(event_id) FROM invalid GROUP BY quarantine_id
    UNION ALL
    SELECT 'fact', booking_id, NULL FROM fact_booking
    UNION ALL
    SELECT 'fact', booking_id, NULL
    FROM latest ANTI JOIN fact_booking USING (booking_id)
    WHERE flight_number IS NOT NULL
),
marked AS (
    SELECT
        *,
        booking_id IN (FROM expired)
            OR event_id IN (SELECT event_id FROM new_silver SEMI JOIN expired USING (booking_id))
            AS moves
    FROM layers
)
SELECT
    table_name,
    booking_id,
    count(*) FILTER (moves) AS archived_rows,
    count(*) - archived_rows AS live_rows
FROM marked
GROUP BY table_name, booking_id
HAVING archived_rows > 0

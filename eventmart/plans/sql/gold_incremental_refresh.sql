WITH new_silver AS (
    SELECT * FROM deduplicated
    UNION ALL
    SELECT * FROM silver_events ANTI JOIN deduplicated USING (event_id)
),
rebuilt AS (
    SELECT
        booking_id,
        event_id AS current_event_id,
        strftime(departure_date, '%Y%m%d')::BIGINT AS date_key,
        sha256(flight_number || '||' || departure_airport || '||' || arrival_airport) AS flight_key,
        event_timestamp,
        if(event_type = 'BOOKING_CANCELLED', 'CANCELLED', 'ACTIVE') AS booking_status,
        passenger_count, amount, currency, booking_channel
    FROM new_silver
    QUALIFY flight_number IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY booking_id ORDER BY event_timestamp DESC, _ingested_at DESC, event_id DESC
    )
),
touched AS (
    SELECT booking_id FROM deduplicated
    UNION
    SELECT booking_id FROM silver_events SEMI JOIN deduplicated USING (event_id)
)
SELECT *
FROM (SELECT * FROM rebuilt UNION ALL SELECT * FROM new_facts ANTI JOIN rebuilt USING (booking_id))
SEMI JOIN touched USING (booking_id)

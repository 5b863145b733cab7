WITH events AS (
    FROM (
        SELECT false AS is_strict, * FROM deliveries
        UNION ALL
        SELECT true, * FROM deliveries WHERE flight_number <> '' AND event_timestamp <= _ingested_at
    )
    QUALIFY precedence = min(precedence) OVER (PARTITION BY is_strict, event_id)
),
bookings AS (
    FROM events
    QUALIFY 1 = row_number() OVER (
        PARTITION BY is_strict, booking_id
        ORDER BY event_timestamp DESC, _ingested_at DESC, event_id DESC
    )
)
SELECT
    booking_id,
    lax.event_id AS event_id_before, tight.event_id AS event_id_after,
    lax.flight_number AS flight_number_before, tight.flight_number AS flight_number_after,
    lax.amount AS amount_before, tight.amount AS amount_after
FROM (FROM bookings WHERE NOT is_strict) AS lax
FULL JOIN (FROM bookings WHERE is_strict) AS tight USING (booking_id)
WHERE lax.event_id IS DISTINCT FROM tight.event_id
    OR lax.flight_number IS DISTINCT FROM tight.flight_number
    OR lax.amount IS DISTINCT FROM tight.amount

WITH events AS (
    FROM deliveries
    WHERE flight_number <> '' AND event_timestamp <= _ingested_at
    QUALIFY precedence = min(precedence) OVER (PARTITION BY event_id)
)
SELECT
    booking_id,
    event_id AS current_event_id,
    strftime(departure_date, '%Y%m%d')::BIGINT AS date_key,
    sha256(flight_number || '||' || departure_airport || '||' || arrival_airport) AS flight_key,
    event_timestamp,
    if(event_type = 'BOOKING_CANCELLED', 'CANCELLED', 'ACTIVE') AS booking_status,
    passenger_count,
    amount,
    currency,
    booking_channel
FROM events
QUALIFY row_number() OVER (
    PARTITION BY booking_id ORDER BY event_timestamp DESC, _ingested_at DESC, event_id DESC
) = 1

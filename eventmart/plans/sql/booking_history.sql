WITH states AS (
    SELECT
        *,
        row(
            booking_status, flight_number, departure_airport, arrival_airport, departure_date,
            passenger_count, amount
        ) AS state
    FROM steps
),
starts AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY booking_id ORDER BY step)
)
SELECT
    booking_id,
    row_number() OVER booking AS version,
    event_id, booking_status, flight_number, departure_airport, arrival_airport, departure_date,
    passenger_count, amount,
    event_timestamp AS valid_from,
    lead(event_timestamp) OVER booking AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW booking AS (PARTITION BY booking_id ORDER BY step)

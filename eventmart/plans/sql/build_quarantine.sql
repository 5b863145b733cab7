SELECT *
FROM invalid
QUALIFY 1 = row_number() OVER (
    PARTITION BY quarantine_id
    ORDER BY
        _ingested_at DESC, _ingestion_date DESC, event_id DESC NULLS LAST,
        event_type DESC NULLS LAST, booking_id DESC NULLS LAST, flight_number DESC NULLS LAST,
        departure_airport DESC NULLS LAST, arrival_airport DESC NULLS LAST,
        currency DESC NULLS LAST, booking_channel DESC NULLS LAST
)

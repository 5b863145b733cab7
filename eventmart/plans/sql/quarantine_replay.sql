WITH stripped AS (
    SELECT * EXCLUDE (failed_rules, is_valid, padding) REPLACE (
        trim(event_id, padding) AS event_id,
        trim(event_type, padding) AS event_type,
        trim(booking_id, padding) AS booking_id,
        trim(flight_number, padding) AS flight_number,
        trim(departure_airport, padding) AS departure_airport,
        trim(arrival_airport, padding) AS arrival_airport,
        trim(currency, padding) AS currency,
        trim(booking_channel, padding) AS booking_channel
    )
    FROM (SELECT *, ' ' || chr(9) || chr(13) || chr(10) || chr(160) AS padding FROM checked)
    WHERE NOT is_valid
),
repaired AS (
    SELECT * REPLACE (
        if(event_type = 'BOOKING_CANCELED', 'BOOKING_CANCELLED', event_type) AS event_type,
        if(currency IN ('EURO', '€'), 'EUR', currency) AS currency
    )
    FROM stripped
)
SELECT *
FROM repaired ANTI JOIN silver_events USING (event_id) ANTI JOIN valid USING (event_id)
WHERE event_id <> '' AND booking_id <> ''
    AND event_type IN ('BOOKING_CREATED', 'BOOKING_UPDATED', 'BOOKING_CANCELLED')
    AND event_timestamp IS NOT NULL AND departure_date IS NOT NULL
    AND regexp_full_match(departure_airport, '[A-Z]{3}[\x{85}\x{2028}\x{2029}]?')
    AND regexp_full_match(arrival_airport, '[A-Z]{3}[\x{85}\x{2028}\x{2029}]?')
    AND departure_airport <> arrival_airport
    AND passenger_count > 0 AND amount >= 0 AND currency = 'EUR'
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY
        _ingested_at DESC, event_timestamp DESC, _source_file DESC, event_type DESC,
        booking_id DESC, flight_number DESC NULLS LAST, departure_airport DESC,
        arrival_airport DESC, departure_date DESC, passenger_count DESC, amount DESC,
        booking_channel DESC NULLS LAST, _ingestion_date DESC
)

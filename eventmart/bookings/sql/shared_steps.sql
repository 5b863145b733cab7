-- Common table expressions that every statement may use.
normalized AS (
    SELECT * REPLACE (
        trim(event_id, ' ') AS event_id,
        upper(trim(event_type, ' ')) AS event_type,
        trim(booking_id, ' ') AS booking_id,
        upper(trim(flight_number, ' ')) AS flight_number,
        upper(trim(departure_airport, ' ')) AS departure_airport,
        upper(trim(arrival_airport, ' ')) AS arrival_airport,
        upper(trim(currency, ' ')) AS currency,
        lower(trim(booking_channel, ' ')) AS booking_channel
    )
    FROM bronze_events
),
checked AS (
    SELECT
        * EXCLUDE (code),
        concat_ws(
            ',',
            if(event_id <> '', NULL, 'event_id_required'),
            if(booking_id <> '', NULL, 'booking_id_required'),
            if(
                event_type IN ('BOOKING_CREATED', 'BOOKING_UPDATED', 'BOOKING_CANCELLED'),
                NULL,
                'valid_event_type'
            ),
            if(event_timestamp IS NOT NULL, NULL, 'event_timestamp_required'),
            if(departure_date IS NOT NULL, NULL, 'departure_date_required'),
            if(regexp_full_match(departure_airport, code), NULL, 'valid_departure_airport'),
            if(regexp_full_match(arrival_airport, code), NULL, 'valid_arrival_airport'),
            if(departure_airport <> arrival_airport, NULL, 'different_airports'),
            if(passenger_count > 0, NULL, 'positive_passenger_count'),
            if(amount >= 0, NULL, 'non_negative_amount'),
            if(currency = 'EUR', NULL, 'currency_is_eur')
        ) AS failed_rules,
        failed_rules = '' AS is_valid
    FROM (SELECT *, '[A-Z]{3}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?' AS code FROM normalized)
),
valid AS (
    SELECT * EXCLUDE (failed_rules, is_valid) FROM checked WHERE is_valid
),
invalid AS (
    SELECT
        *,
        sha256(array_to_string(
            [
                coalesce(part, '<null>')
                FOR part IN [
                    event_id, event_type, make_timestamp(epoch_us(event_timestamp))::VARCHAR,
                    booking_id, flight_number, departure_airport, arrival_airport,
                    departure_date::VARCHAR, passenger_count::VARCHAR, amount::VARCHAR,
                    currency, booking_channel, _source_file
                ]
            ],
            '||'
        )) AS quarantine_id
    FROM checked
    WHERE NOT is_valid
),
-- Valid deliveries, numbered within their event from the one that wins.
deliveries AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY event_id
            ORDER BY
                _ingested_at DESC, event_timestamp DESC, _source_file DESC, event_type DESC,
                booking_id DESC, flight_number DESC NULLS LAST, departure_airport DESC,
                arrival_airport DESC, departure_date DESC, passenger_count DESC, amount DESC,
                booking_channel DESC NULLS LAST, _ingestion_date DESC
        ) AS precedence
    FROM valid
),
deduplicated AS (
    SELECT * EXCLUDE (precedence) FROM deliveries WHERE precedence = 1
),
-- Silver events, numbered within their booking in business order.
steps AS (
    SELECT
        *,
        if(event_type = 'BOOKING_CANCELLED', 'CANCELLED', 'ACTIVE') AS booking_status,
        departure_airport || '-' || arrival_airport AS route,
        make_timestamp(epoch_us(event_timestamp))::DATE AS event_date,
        row_number() OVER (
            PARTITION BY booking_id ORDER BY event_timestamp, _ingested_at, event_id
        ) AS step
    FROM silver_events
),
current_events AS (
    FROM steps QUALIFY step = max(step) OVER (PARTITION BY booking_id)
),
openings AS (
    FROM steps
    WHERE event_type = 'BOOKING_CREATED'
    QUALIFY step = min(step) OVER (PARTITION BY booking_id)
),
new_facts AS (
    SELECT
        booking_id,
        event_id AS current_event_id,
        strftime(departure_date, '%Y%m%d')::BIGINT AS date_key,
        sha256(flight_number || '||' || departure_airport || '||' || arrival_airport) AS flight_key,
        event_timestamp,
        booking_status,
        passenger_count,
        amount,
        currency,
        booking_channel
    FROM current_events
    WHERE flight_number IS NOT NULL
),
star AS (
    FROM fact_booking JOIN dim_date USING (date_key) JOIN dim_flight USING (flight_key)
)

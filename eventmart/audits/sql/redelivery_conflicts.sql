WITH versions AS (
    SELECT
        *,
        row(
            event_type, event_timestamp, booking_id, flight_number, departure_airport,
            arrival_airport, departure_date, passenger_count, amount, currency, booking_channel
        ) AS payload,
        rank() OVER (
            PARTITION BY event_id
            ORDER BY _ingested_at DESC, event_timestamp DESC, _source_file DESC
        ) AS arrival
    FROM valid
)
SELECT
    event_id,
    count(*) AS delivery_count,
    count(DISTINCT payload) AS version_count,
    concat_ws(
        ',',
        if(count(DISTINCT [event_type]) > 1, 'event_type', NULL),
        if(count(DISTINCT [event_timestamp]) > 1, 'event_timestamp', NULL),
        if(count(DISTINCT [booking_id]) > 1, 'booking_id', NULL),
        if(count(DISTINCT [flight_number]) > 1, 'flight_number', NULL),
        if(count(DISTINCT [departure_airport]) > 1, 'departure_airport', NULL),
        if(count(DISTINCT [arrival_airport]) > 1, 'arrival_airport', NULL),
        if(count(DISTINCT [departure_date]) > 1, 'departure_date', NULL),
        if(count(DISTINCT [passenger_count]) > 1, 'passenger_count', NULL),
        if(count(DISTINCT [amount]) > 1, 'amount', NULL),
        if(count(DISTINCT [currency]) > 1, 'currency', NULL),
        if(count(DISTINCT [booking_channel]) > 1, 'booking_channel', NULL)
    ) AS differing_fields,
    count(DISTINCT payload) FILTER (arrival = 1) > 1 AS is_tied
FROM versions
GROUP BY event_id
HAVING version_count > 1

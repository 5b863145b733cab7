WITH
dates AS (
    SELECT date_key AS stored, strftime(departure_date, '%Y%m%d')::BIGINT AS proper
    FROM dim_date
    WHERE departure_date IS NOT NULL
    UNION
    SELECT date_key, date_key
    FROM fact_booking
    WHERE date_key >= 10000000 AND try_strptime(date_key::VARCHAR, '%Y%m%d') IS NOT NULL
),
flights AS (
    SELECT
        lower(trim(flight_key, ' ')) AS stored,
        sha256(flight_number || '||' || departure_airport || '||' || arrival_airport) AS proper
    FROM (
        FROM dim_flight
        UNION BY NAME
        SELECT flight_number, departure_airport, arrival_airport FROM silver_events
    )
),
mended AS (
    SELECT
        * REPLACE (
            if(
                date_key IN (SELECT proper FROM dates),
                date_key,
                (
                    SELECT if(count(DISTINCT proper) = 1, min(proper), NULL)
                    FROM dates
                    WHERE stored = f.date_key
                )
            ) AS date_key,
            if(
                lower(trim(flight_key, ' ')) IN (SELECT proper FROM flights),
                lower(trim(flight_key, ' ')),
                (
                    SELECT if(count(DISTINCT proper) = 1, min(proper), NULL)
                    FROM flights
                    WHERE stored = lower(trim(f.flight_key, ' '))
                )
            ) AS flight_key,
            upper(trim(booking_status, ' ')) AS booking_status
        ),
        sha256(concat_ws(
            '||', booking_id, current_event_id, f.date_key, f.flight_key,
            coalesce(epoch_us(event_timestamp)::VARCHAR, '<null>'), f.booking_status,
            passenger_count, amount, currency, coalesce(booking_channel, '<null>')
        )) AS row_hash
    FROM fact_booking AS f
)
SELECT * EXCLUDE (row_hash)
FROM mended
WHERE COLUMNS(* EXCLUDE (event_timestamp, booking_channel)) IS NOT NULL
    AND booking_status IN ('ACTIVE', 'CANCELLED')
    AND passenger_count >= 0
    AND amount >= 0
QUALIFY row_number() OVER (
    PARTITION BY booking_id
    ORDER BY event_timestamp DESC NULLS LAST, current_event_id DESC, row_hash DESC
) = 1

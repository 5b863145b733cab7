WITH bookings AS (
    FROM deduplicated
    QUALIFY 1 = row_number() OVER (
        PARTITION BY booking_id ORDER BY event_timestamp DESC, _ingested_at DESC, event_id DESC
    )
)
SELECT
    (SELECT count(*) FROM bronze_events) AS bronze_rows,
    (SELECT count(DISTINCT event_id) FROM valid) AS silver_rows,
    (SELECT count(*) - count(DISTINCT event_id) FROM valid) AS valid_duplicates,
    (SELECT count(DISTINCT quarantine_id) FROM invalid) AS quarantine_rows,
    (SELECT count(*) - count(DISTINCT quarantine_id) FROM invalid) AS invalid_duplicates,
    count(DISTINCT departure_date) AS dim_date_rows,
    count(DISTINCT concat_ws('||', flight_number, departure_airport, arrival_airport))
        AS dim_flight_rows,
    count(flight_number) AS fact_rows,
    count(*) - count(flight_number) AS bookings_without_fact
FROM bookings

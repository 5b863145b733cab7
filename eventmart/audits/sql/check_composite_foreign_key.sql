SELECT
    flight_number, departure_airport, arrival_airport,
    count(*) AS event_count,
    count(DISTINCT booking_id) AS booking_count,
    min(_ingested_at) AS first_ingested_at
FROM silver_events ANTI JOIN dim_flight USING (flight_number, departure_airport, arrival_airport)
GROUP BY ALL

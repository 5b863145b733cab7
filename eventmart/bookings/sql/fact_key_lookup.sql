SELECT
    booking_id, event_id AS current_event_id, date_key, flight_key, event_timestamp,
    booking_status, passenger_count, amount, currency, booking_channel
FROM current_events
JOIN dim_date USING (departure_date)
JOIN dim_flight USING (flight_number, departure_airport, arrival_airport)

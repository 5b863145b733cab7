SELECT
    as_of_date, booking_id, event_id, booking_status, flight_number, departure_date,
    passenger_count, amount
FROM (SELECT *, make_date(2025, unnest([2, 3, 4, 5, 6, 7]), 1) AS as_of_date FROM steps)
WHERE event_date < as_of_date
QUALIFY step = max(step) OVER (PARTITION BY as_of_date, booking_id)

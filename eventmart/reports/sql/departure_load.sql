SELECT *, if(passenger_count > 0, revenue::DOUBLE / passenger_count, NULL) AS revenue_per_passenger
FROM (
    SELECT
        departure_date, flight_number, route,
        count(*) AS booking_count,
        coalesce(sum(passenger_count), 0)::BIGINT AS passenger_count,
        coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM star
    WHERE booking_status = 'ACTIVE'
    GROUP BY ALL
)

WITH sides (airport, year, month, departing, arriving, destination) AS (
    SELECT departure_airport, year, month, passenger_count, 0, arrival_airport
    FROM star WHERE booking_status = 'ACTIVE'
    UNION ALL
    SELECT arrival_airport, year, month, 0, passenger_count, NULL
    FROM star WHERE booking_status = 'ACTIVE'
)
SELECT
    airport, year, month,
    coalesce(sum(departing), 0)::BIGINT AS departing_passengers,
    coalesce(sum(arriving), 0)::BIGINT AS arriving_passengers,
    count(DISTINCT destination) AS destination_count
FROM sides
WHERE airport IS NOT NULL
GROUP BY ALL

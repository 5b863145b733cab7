WITH RECURSIVE legs AS (
    SELECT DISTINCT departure_airport, arrival_airport
    FROM current_events
    WHERE booking_status = 'ACTIVE'
),
journeys (origin, destination, flown) AS (
    SELECT departure_airport, arrival_airport, 1 FROM legs
    UNION
    SELECT origin, arrival_airport, flown + 1
    FROM journeys JOIN legs ON departure_airport = destination
    -- A shortest journey departs from no airport twice.
    WHERE flown < (SELECT count(DISTINCT departure_airport) FROM legs)
)
SELECT origin, destination, min(flown) AS min_legs
FROM journeys
WHERE origin <> destination
GROUP BY ALL

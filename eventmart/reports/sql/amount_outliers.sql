WITH fares AS (
    SELECT
        booking_id, route, amount,
        (((amount * 100)::BIGINT // passenger_count) * 0.01)::DECIMAL(10, 2) AS fare
    FROM current_events
    WHERE booking_status = 'ACTIVE'
),
medians AS (
    SELECT route, list(fare ORDER BY fare)[(count(*) + 1) // 2] AS median_fare
    FROM fares
    GROUP BY route
)
SELECT *, if(fare > median_fare, 'HIGH', 'LOW') AS direction
FROM fares JOIN medians USING (route)
WHERE fare > 5 * median_fare OR 5 * fare < median_fare

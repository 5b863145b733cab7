SELECT
    year, month, route,
    count(*) AS booking_count,
    count(*) FILTER (booking_status = 'CANCELLED') AS cancelled_count,
    cancelled_count / booking_count AS cancellation_rate,
    coalesce(sum(passenger_count) FILTER (booking_status = 'CANCELLED'), 0)::BIGINT
        AS cancelled_passengers,
    coalesce(sum(amount) FILTER (booking_status = 'CANCELLED'), 0)::DECIMAL(20, 2)
        AS cancelled_revenue
FROM star
WHERE booking_status IN ('ACTIVE', 'CANCELLED')
GROUP BY year, month, route

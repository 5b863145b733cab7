WITH totals AS (
    SELECT
        year, month, route, flight_number,
        count(*) AS active_booking_count,
        sum(passenger_count)::BIGINT AS passenger_count,
        sum(amount)::DECIMAL(20, 2) AS booking_revenue_eur,
        (sum(amount) * 100)::HUGEINT AS cents,
        nullif(count(amount), 0) AS n
    FROM star
    WHERE booking_status = 'ACTIVE'
    GROUP BY year, month, route, flight_number
)
SELECT
    * EXCLUDE (cents, n),
    -- The mean, to six decimals and then to two, in whole-number arithmetic.
    (
        (sign(cents) * (((20000 * abs(cents) + n) // (2 * n) + 5000) // 10000))::BIGINT * 0.01
    )::DECIMAL(10, 2) AS average_booking_value_eur
FROM totals
ORDER BY year, month, booking_revenue_eur DESC

WITH bookings AS (
    FROM deduplicated
    QUALIFY 1 = row_number() OVER (
        PARTITION BY booking_id ORDER BY event_timestamp DESC, _ingested_at DESC, event_id DESC
    )
),
totals AS (
    SELECT
        year(departure_date)::INT AS year,
        month(departure_date)::INT AS month,
        departure_airport || '-' || arrival_airport AS route,
        flight_number,
        count(*) AS active_booking_count,
        sum(passenger_count)::BIGINT AS passenger_count,
        sum(amount)::DECIMAL(20, 2) AS booking_revenue_eur,
        (sum(amount) * 100)::HUGEINT AS cents,
        count(*) AS n
    FROM bookings
    WHERE event_type <> 'BOOKING_CANCELLED' AND flight_number IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (cents, n),
    -- The mean, to six decimals and then to two, in whole-number arithmetic.
    ((((20000 * cents + n) // (2 * n) + 5000) // 10000)::BIGINT * 0.01)::DECIMAL(10, 2)
        AS average_booking_value_eur
FROM totals
ORDER BY year, month, booking_revenue_eur DESC

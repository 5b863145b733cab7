SELECT
    departure_airport,
    booking_channel,
    count(*) AS booking_count,
    avg(ahead) AS mean_days,
    list(ahead ORDER BY ahead)[(count(*) + 1) // 2] AS median_days,
    list(ahead ORDER BY ahead)[(9 * count(*) + 9) // 10] AS p90_days
FROM (SELECT *, (departure_date - event_date)::INT AS ahead FROM openings)
GROUP BY departure_airport, booking_channel

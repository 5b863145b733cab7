WITH events AS (
    FROM (
        SELECT true AS reported, * FROM deliveries
        WHERE _ingested_at < TIMESTAMPTZ '2025-10-02 00:00:00+00'
        UNION ALL
        SELECT false, * FROM deliveries
    )
    QUALIFY precedence = min(precedence) OVER (PARTITION BY reported, event_id)
),
bookings AS (
    FROM events
    WHERE event_timestamp < TIMESTAMPTZ '2025-10-01 00:00:00+00'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY reported, booking_id
        ORDER BY event_timestamp DESC, _ingested_at DESC, event_id DESC
    )
)
SELECT
    year(departure_date)::INT AS year,
    month(departure_date)::INT AS month,
    departure_airport || '-' || arrival_airport AS route,
    count(*) FILTER (reported) AS reported_bookings,
    count(*) FILTER (NOT reported) AS restated_bookings,
    sum(if(reported, amount, 0))::DECIMAL(20, 2) AS reported_revenue,
    sum(if(reported, 0, amount))::DECIMAL(20, 2) AS restated_revenue,
    sum(if(reported, -amount, amount))::DECIMAL(20, 2) AS revenue_change
FROM bookings
WHERE event_type <> 'BOOKING_CANCELLED'
GROUP BY ALL

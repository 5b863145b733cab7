SELECT
    earlier.route AS from_route,
    later.route AS to_route,
    count(*) AS rebooking_count,
    count(DISTINCT later.booking_id) AS booking_count,
    count(*) FILTER (earlier.departure_date <> later.departure_date) AS date_changes,
    sum(later.amount - earlier.amount)::DECIMAL(20, 2) AS amount_change
FROM steps AS earlier
JOIN steps AS later ON later.booking_id = earlier.booking_id AND later.step = earlier.step + 1
WHERE earlier.booking_status = 'ACTIVE' AND later.booking_status = 'ACTIVE' AND (
    earlier.flight_number IS DISTINCT FROM later.flight_number
    OR earlier.route <> later.route
    OR earlier.departure_date <> later.departure_date
)
GROUP BY ALL

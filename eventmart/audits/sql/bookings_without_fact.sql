SELECT
    booking_id,
    event_id AS current_event_id,
    amount,
    if(booking_id IN (SELECT booking_id FROM fact_booking), 'STALE', 'ABSENT') AS fact_state,
    (
        SELECT arg_max(steps.flight_number, steps.step)
        FROM steps
        WHERE steps.booking_id = current_events.booking_id AND steps.flight_number IS NOT NULL
    ) AS last_known_flight
FROM current_events
WHERE flight_number IS NULL

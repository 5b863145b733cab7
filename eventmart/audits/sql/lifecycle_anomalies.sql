WITH placed AS (
    SELECT
        *,
        min(step) FILTER (event_type = 'BOOKING_CREATED') OVER (PARTITION BY booking_id) AS opening,
        lag(booking_status) OVER (PARTITION BY booking_id ORDER BY step) AS status_before
    FROM steps
),
marked AS (
    SELECT
        *,
        unnest([
            if(opening IS NULL, 'NO_CREATION', NULL),
            if(step < opening, 'BEFORE_CREATION', NULL),
            if(step > opening AND event_type = 'BOOKING_CREATED', 'REPEATED_CREATION', NULL),
            if(
                status_before = 'CANCELLED',
                if(booking_status = 'ACTIVE', 'REACTIVATED', 'REPEATED_CANCELLATION'),
                NULL
            )
        ]) AS anomaly
    FROM placed
)
SELECT booking_id, anomaly, count(*) AS event_count, arg_min(event_id, step) AS first_event_id
FROM marked
WHERE anomaly IS NOT NULL
GROUP BY ALL

SELECT
    event_id, booking_id, event_type, event_timestamp, _ingested_at,
    max(event_timestamp) OVER (
        PARTITION BY booking_id ORDER BY epoch_us(_ingested_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_known_timestamp
FROM silver_events
QUALIFY newest_known_timestamp > event_timestamp

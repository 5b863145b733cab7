SELECT
    *,
    concat_ws(
        ',',
        if(booking_id IS NULL, 'booking_id', NULL),
        if(current_event_id IS NULL, 'current_event_id', NULL),
        if(date_key IS NULL, 'date_key', NULL),
        if(flight_key IS NULL, 'flight_key', NULL),
        if(booking_status IS NULL, 'booking_status', NULL),
        if(passenger_count IS NULL, 'passenger_count', NULL),
        if(amount IS NULL, 'amount', NULL),
        if(currency IS NULL, 'currency', NULL)
    ) AS null_columns,
    concat_ws(
        ',', if(passenger_count < 0, 'passenger_count', NULL), if(amount < 0, 'amount', NULL)
    ) AS negative_columns
FROM fact_booking
WHERE null_columns <> '' OR negative_columns <> ''

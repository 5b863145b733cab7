WITH counted (check_number, table_name, check_type, violation_count) AS (
    SELECT 1, 'dim_date', 'not_empty', (count(*) = 0)::BIGINT FROM dim_date
    UNION ALL
    SELECT 2, 'dim_flight', 'not_empty', (count(*) = 0)::BIGINT FROM dim_flight
    UNION ALL
    SELECT 3, 'fact_booking', 'not_empty', (count(*) = 0)::BIGINT FROM fact_booking
    UNION ALL
    SELECT 4, 'dim_date', 'not_null', count(*)
    FROM dim_date
    WHERE date_key IS NULL OR departure_date IS NULL
    UNION ALL
    SELECT 5, 'dim_flight', 'not_null', count(*)
    FROM dim_flight
    WHERE (flight_key || flight_number || departure_airport || arrival_airport || route) IS NULL
    UNION ALL
    SELECT 6, 'fact_booking', 'not_null', count(*)
    FROM fact_booking
    WHERE (booking_id || current_event_id || flight_key || booking_status || currency) IS NULL
        OR date_key IS NULL OR passenger_count IS NULL OR amount IS NULL
    UNION ALL
    SELECT 7, 'dim_date', 'unique', count(*)
    FROM (SELECT 1 FROM dim_date GROUP BY date_key HAVING count(*) > 1)
    UNION ALL
    SELECT 8, 'dim_date', 'unique', count(*)
    FROM (SELECT 1 FROM dim_date GROUP BY departure_date HAVING count(*) > 1)
    UNION ALL
    SELECT 9, 'dim_flight', 'unique', count(*)
    FROM (SELECT 1 FROM dim_flight GROUP BY flight_key HAVING count(*) > 1)
    UNION ALL
    SELECT 10, 'dim_flight', 'unique', count(*)
    FROM (
        SELECT 1 FROM dim_flight
        GROUP BY flight_number, departure_airport, arrival_airport HAVING count(*) > 1
    )
    UNION ALL
    SELECT 11, 'fact_booking', 'unique', count(*)
    FROM (SELECT 1 FROM fact_booking GROUP BY booking_id HAVING count(*) > 1)
    UNION ALL
    SELECT 12, 'fact_booking', 'foreign_key', count(*)
    FROM (SELECT DISTINCT date_key FROM fact_booking ANTI JOIN dim_date USING (date_key))
    UNION ALL
    SELECT 13, 'fact_booking', 'foreign_key', count(*)
    FROM (SELECT DISTINCT flight_key FROM fact_booking ANTI JOIN dim_flight USING (flight_key))
    UNION ALL
    SELECT 14, 'fact_booking', 'non_negative', count(*)
    FROM fact_booking
    WHERE passenger_count < 0 OR amount < 0
)
SELECT
    *,
    violation_count = 0 AS passed,
    check_number IS NOT DISTINCT FROM (
        SELECT min(check_number) FROM counted WHERE violation_count > 0
    ) AS is_first_failure
FROM counted

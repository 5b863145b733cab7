WITH bad_files AS (
    SELECT _source_file
    FROM checked
    GROUP BY _source_file
    HAVING 2 * count(*) FILTER (NOT is_valid) > count(*)
),
both_silvers AS (
    SELECT *, false AS is_after FROM deliveries WHERE precedence = 1
    UNION ALL
    SELECT *, true
    FROM deliveries ANTI JOIN bad_files USING (_source_file)
    QUALIFY precedence = min(precedence) OVER (PARTITION BY event_id)
),
both_facts AS (
    SELECT
        booking_id,
        event_id AS current_event_id,
        strftime(departure_date, '%Y%m%d')::BIGINT AS date_key,
        sha256(flight_number || '||' || departure_airport || '||' || arrival_airport) AS flight_key,
        event_timestamp,
        if(event_type = 'BOOKING_CANCELLED', 'CANCELLED', 'ACTIVE') AS booking_status,
        passenger_count, amount, currency, booking_channel, is_after
    FROM both_silvers
    QUALIFY flight_number IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY booking_id, is_after
        ORDER BY event_timestamp DESC, _ingested_at DESC, event_id DESC
    )
),
distinct_rows AS (
    SELECT * EXCLUDE (is_after), bool_or(NOT is_after) AS was_there, bool_or(is_after) AS is_there
    FROM both_facts
    GROUP BY ALL
)
SELECT
    * EXCLUDE (was_there, is_there),
    CASE
        WHEN count(*) OVER (PARTITION BY booking_id) = 2 THEN 'UPDATE'
        WHEN NOT was_there THEN 'INSERT'
        WHEN NOT is_there THEN 'DELETE'
        ELSE 'UNCHANGED'
    END AS change_type
FROM distinct_rows
QUALIFY is_there OR change_type = 'DELETE'

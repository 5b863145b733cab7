WITH objects AS (
    FROM (SELECT *, if(json_valid(line_text), line_text, 'null')::JSON AS doc FROM landing_lines)
    WHERE json_type(doc) = 'OBJECT'
)
SELECT
    field.key AS field_name,
    CASE
        WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field.type)
    END AS json_type,
    field.key IN (
        'event_id', 'event_type', 'event_timestamp', 'booking_id', 'flight_number',
        'departure_airport', 'arrival_airport', 'departure_date', 'passenger_count', 'amount',
        'currency', 'booking_channel'
    ) AS is_declared,
    count(*) AS line_count,
    count(DISTINCT source_file) AS file_count,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at
FROM objects, LATERAL json_each(doc) AS field
GROUP BY ALL

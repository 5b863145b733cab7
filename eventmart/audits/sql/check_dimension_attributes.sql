WITH
compared AS (
    SELECT
        'dim_date' AS dimension_table,
        date_key::VARCHAR AS key_text,
        unnest([
            'date_key', 'year', 'quarter', 'month', 'month_name', 'day_of_month', 'day_of_week'
        ]) AS column_name,
        unnest([
            date_key::VARCHAR, year::VARCHAR, quarter::VARCHAR, month::VARCHAR, month_name,
            day_of_month::VARCHAR, day_of_week::VARCHAR
        ]) AS stored_value,
        unnest([
            strftime(departure_date, '%Y%m%d')::BIGINT::VARCHAR, year(departure_date)::VARCHAR,
            quarter(departure_date)::VARCHAR, month(departure_date)::VARCHAR,
            monthname(departure_date), day(departure_date)::VARCHAR,
            (dayofweek(departure_date) + 1)::VARCHAR
        ]) AS expected_value
    FROM dim_date
    WHERE departure_date IS NOT NULL
    UNION ALL
    SELECT
        'dim_flight',
        flight_key,
        unnest(['flight_key', 'route']),
        unnest([flight_key, route]),
        unnest([
            sha256(concat_ws('||', flight_number, departure_airport, arrival_airport)),
            departure_airport || '-' || arrival_airport
        ])
    FROM dim_flight
    WHERE departure_airport IS NOT NULL AND arrival_airport IS NOT NULL
),
uses AS (
    SELECT 'dim_date' AS dimension_table, date_key::VARCHAR AS key_text, count(*) AS n
    FROM fact_booking
    GROUP BY ALL
    UNION ALL
    SELECT 'dim_flight', flight_key, count(*) FROM fact_booking GROUP BY ALL
)
SELECT compared.*, count(*) AS dimension_rows, coalesce(any_value(n), 0) AS fact_rows
FROM compared LEFT JOIN uses USING (dimension_table, key_text)
WHERE stored_value IS DISTINCT FROM expected_value
GROUP BY ALL

WITH keys (check_number, key_text, row_count, distinct_rows) AS (
    SELECT 7, coalesce(date_key::VARCHAR, '<null>'), count(*), count(DISTINCT whole)
    FROM dim_date AS whole GROUP BY date_key
    UNION ALL
    SELECT 8, coalesce(departure_date::VARCHAR, '<null>'), count(*), count(DISTINCT whole)
    FROM dim_date AS whole GROUP BY departure_date
    UNION ALL
    SELECT 9, coalesce(flight_key, '<null>'), count(*), count(DISTINCT whole)
    FROM dim_flight AS whole GROUP BY flight_key
    UNION ALL
    SELECT
        10,
        concat_ws(
            '||',
            coalesce(flight_number, '<null>'),
            coalesce(departure_airport, '<null>'),
            coalesce(arrival_airport, '<null>')
        ),
        count(*),
        count(DISTINCT whole)
    FROM dim_flight AS whole GROUP BY flight_number, departure_airport, arrival_airport
    UNION ALL
    SELECT 11, coalesce(booking_id, '<null>'), count(*), count(DISTINCT whole)
    FROM fact_booking AS whole GROUP BY booking_id
)
SELECT * FROM keys WHERE row_count > 1

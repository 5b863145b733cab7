SELECT
    dimension_table,
    key_text,
    count(*) AS fact_rows,
    coalesce(sum(amount) FILTER (booking_status = 'ACTIVE'), 0)::DECIMAL(20, 2) AS active_revenue
FROM (
    SELECT 'dim_date' AS dimension_table, date_key::VARCHAR AS key_text, *
    FROM fact_booking ANTI JOIN dim_date USING (date_key)
    UNION ALL
    SELECT 'dim_flight', flight_key AS key_text, *
    FROM fact_booking ANTI JOIN dim_flight USING (flight_key)
)
GROUP BY ALL

SELECT 'dim_date' AS dimension_table, date_key::VARCHAR AS key_text, count(*) AS dimension_rows
FROM dim_date ANTI JOIN fact_booking USING (date_key)
GROUP BY date_key
UNION ALL
SELECT 'dim_flight', flight_key, count(*)
FROM dim_flight ANTI JOIN fact_booking USING (flight_key)
GROUP BY flight_key

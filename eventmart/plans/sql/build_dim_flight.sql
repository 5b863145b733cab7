WITH members AS (
    SELECT DISTINCT
        sha256(concat_ws('||', flight_number, departure_airport, arrival_airport)) AS flight_key,
        flight_number, departure_airport, arrival_airport, route
    FROM current_events
)
SELECT members.* FROM members LEFT JOIN dim_flight USING (flight_key)
UNION ALL
SELECT * FROM dim_flight ANTI JOIN members USING (flight_key)

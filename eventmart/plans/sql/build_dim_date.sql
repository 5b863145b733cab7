WITH members AS (
    SELECT DISTINCT
        strftime(departure_date, '%Y%m%d')::BIGINT AS date_key,
        departure_date,
        year(departure_date)::INT AS year,
        quarter(departure_date)::INT AS quarter,
        month(departure_date)::INT AS month,
        monthname(departure_date) AS month_name,
        day(departure_date)::INT AS day_of_month,
        (dayofweek(departure_date) + 1)::INT AS day_of_week
    FROM current_events
)
SELECT members.* FROM members LEFT JOIN dim_date USING (date_key)
UNION ALL
SELECT * FROM dim_date ANTI JOIN members USING (date_key)

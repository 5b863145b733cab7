SELECT
    CASE grouping(year, quarter, month, day_of_week)
        WHEN 0 THEN 'weekday'
        WHEN 1 THEN 'month'
        WHEN 3 THEN 'quarter'
        WHEN 7 THEN 'year'
        ELSE 'all'
    END AS grain,
    year, quarter, month, day_of_week,
    count(*) AS booking_count,
    coalesce(sum(passenger_count), 0)::BIGINT AS passenger_count,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM fact_booking JOIN dim_date USING (date_key)
WHERE booking_status = 'ACTIVE'
GROUP BY ROLLUP (year, quarter, month, day_of_week)

SELECT
    *,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY year, month), 0)::DOUBLE
        AS revenue_share
FROM (
    SELECT
        year, month, booking_channel,
        count(*) AS booking_count,
        coalesce(sum(passenger_count), 0)::BIGINT AS passenger_count,
        coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM fact_booking JOIN dim_date USING (date_key)
    WHERE booking_status = 'ACTIVE'
    GROUP BY ALL
)

WITH movements AS (
    SELECT
        *,
        if(booking_status = 'ACTIVE', amount, 0) AS worth,
        worth - coalesce(lag(worth) OVER (PARTITION BY booking_id ORDER BY step), 0) AS movement
    FROM steps
),
days AS (
    SELECT
        event_date,
        count(*) AS event_count,
        sum(if(step = 1, movement, 0))::DECIMAL(20, 2) AS new_revenue,
        sum(if(step > 1 AND booking_status = 'ACTIVE', movement, 0))::DECIMAL(20, 2)
            AS changed_revenue,
        sum(if(step > 1 AND booking_status = 'CANCELLED', movement, 0))::DECIMAL(20, 2)
            AS cancelled_revenue,
        sum(movement)::DECIMAL(20, 2) AS net_revenue
    FROM movements
    GROUP BY event_date
)
SELECT *, (sum(net_revenue) OVER (ORDER BY event_date))::DECIMAL(20, 2) AS closing_revenue
FROM days

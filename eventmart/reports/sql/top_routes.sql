WITH revenues AS (
    SELECT year, month, route, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM star
    WHERE booking_status = 'ACTIVE' AND year IS NOT NULL AND month IS NOT NULL AND route IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        (row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC, route))::INT AS place
    FROM revenues
)
SELECT
    this.year, this.month, this.place AS revenue_rank, this.route, this.revenue,
    earlier.revenue AS previous_revenue, earlier.place AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.route = this.route
    AND earlier.year = if(this.month = 1, this.year - 1, this.year)
    AND earlier.month = if(this.month = 1, 12, this.month - 1)
WHERE this.place <= 10

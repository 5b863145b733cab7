WITH outcomes AS (
    SELECT
        date_trunc('week', event_date)::DATE AS cohort_week,
        weeks_after,
        EXISTS (
            FROM steps
            WHERE steps.booking_id = opened.booking_id
                AND steps.booking_status = 'CANCELLED'
                AND epoch_us(steps.event_timestamp) - epoch_us(opened.event_timestamp)
                    BETWEEN 0 AND weeks_after * 168 * 3600000000 - 1
        ) AS is_cancelled
    FROM (SELECT *, unnest(range(1, 13))::INT AS weeks_after FROM openings) AS opened
)
SELECT
    cohort_week,
    weeks_after,
    count(*) AS cohort_size,
    count(*) FILTER (is_cancelled) AS cancelled_count,
    cancelled_count / cohort_size AS cancelled_share
FROM outcomes
GROUP BY cohort_week, weeks_after

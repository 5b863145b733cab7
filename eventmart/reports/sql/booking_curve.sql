WITH probes AS (
    SELECT *, departure_date - days_before AS probe_date
    FROM (SELECT *, unnest([90, 60, 30, 14, 7, 0]) AS days_before FROM steps)
    WHERE booking_status = 'ACTIVE'
),
day_ends AS (
    SELECT booking_id, event_date, max(step) AS step FROM steps GROUP BY ALL
)
SELECT
    route,
    year(departure_date)::INT AS year,
    month(departure_date)::INT AS month,
    days_before,
    count(*) AS booking_count,
    sum(passenger_count)::BIGINT AS passenger_count,
    sum(amount)::DECIMAL(20, 2) AS revenue
FROM probes
ASOF JOIN day_ends ON probes.booking_id = day_ends.booking_id AND probe_date >= day_ends.event_date
WHERE probes.step = day_ends.step
GROUP BY ALL

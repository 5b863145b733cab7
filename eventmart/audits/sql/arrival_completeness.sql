WITH loads AS (
    SELECT make_timestamp(epoch_us(_ingested_at))::DATE AS day FROM bronze_events
),
first_deliveries AS (
    SELECT
        make_timestamp(epoch_us(event_timestamp))::DATE AS happened_on,
        make_timestamp(epoch_us(_ingested_at))::DATE AS loaded_on,
        (SELECT min(day) FROM loads) AS first_load,
        (SELECT max(day) FROM loads) AS last_load
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at, event_timestamp) = 1
)
SELECT
    date_trunc('week', happened_on)::DATE AS event_week,
    within_days,
    count(*) FILTER (happened_on <= loaded_on) AS event_count,
    count(*) FILTER (happened_on > loaded_on) AS future_dated_count,
    count(*) FILTER (loaded_on - happened_on BETWEEN 0 AND within_days) AS loaded_count,
    event_week >= min(first_load) AND event_week + 6 + within_days <= max(last_load) AS is_observed,
    if(is_observed, loaded_count / nullif(event_count, 0), NULL) AS loaded_share
FROM (SELECT *, unnest([1, 2, 3, 7, 14, 30]) AS within_days FROM first_deliveries)
GROUP BY event_week, within_days

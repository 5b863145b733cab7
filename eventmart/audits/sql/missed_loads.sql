WITH days AS (SELECT _ingestion_date AS day, count(*) AS n FROM bronze_events GROUP BY ALL)
SELECT
    earlier.day + 1 AS first_missed_date,
    (later.day - earlier.day - 1)::INT AS missed_days,
    earlier.n AS rows_before,
    later.n AS rows_after,
    later.n / (earlier.n * (missed_days + 1)) AS catch_up_ratio
FROM days AS later ASOF JOIN days AS earlier ON later.day > earlier.day
WHERE missed_days > 0

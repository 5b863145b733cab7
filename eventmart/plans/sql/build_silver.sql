SELECT * FROM deduplicated
UNION ALL
SELECT * FROM silver_events ANTI JOIN deduplicated USING (event_id)

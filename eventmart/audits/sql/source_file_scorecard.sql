WITH files AS (
    SELECT
        _source_file,
        count(*) AS received_rows,
        count(DISTINCT _ingested_at) AS load_count,
        count(*) FILTER (NOT is_valid) AS invalid_rows
    FROM checked
    GROUP BY ALL
),
kept AS (SELECT _source_file, count(*) AS n FROM deduplicated GROUP BY ALL),
quarantined AS (SELECT _source_file, count(DISTINCT quarantine_id) AS n FROM invalid GROUP BY ALL)
SELECT
    _source_file,
    received_rows,
    load_count,
    coalesce(kept.n, 0) AS kept_rows,
    received_rows - invalid_rows - kept_rows AS valid_duplicates,
    coalesce(quarantined.n, 0) AS quarantine_rows,
    invalid_rows - quarantine_rows AS invalid_duplicates,
    invalid_rows / received_rows AS invalid_share
FROM files LEFT JOIN kept USING (_source_file) LEFT JOIN quarantined USING (_source_file)

WITH files AS (
    SELECT
        source_file,
        list(line_text ORDER BY line_text) AS content,
        count(*) AS line_count,
        min(landed_at) AS landed_at
    FROM landing_lines
    GROUP BY source_file
)
SELECT
    source_file,
    first_value(source_file) OVER copies AS original_file,
    line_count,
    landed_at,
    first_value(landed_at) OVER copies AS original_landed_at
FROM files
WINDOW copies AS (PARTITION BY content ORDER BY landed_at, source_file)
QUALIFY source_file <> original_file

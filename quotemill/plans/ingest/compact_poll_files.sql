SELECT landed_at::DATE AS landing_date, poller_id,
    count(*) AS file_count,
    count(DISTINCT file_text) AS distinct_texts,
    sum(strlen(file_text))::BIGINT AS total_bytes,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at
FROM poll_files
GROUP BY ALL

SELECT poller_id, landed_at::DATE AS landing_date,
    count(*) AS bar_count,
    count(*) FILTER (seconds < 0) AS ahead_count,
    count(*) FILTER (seconds > 600) AS late_count,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_delay,
    list(seconds ORDER BY seconds)[(count(*) * 95 + 99) // 100] AS p95_delay,
    max(seconds) AS max_delay
FROM (
    SELECT *, delay // 1000000 - (delay % 1000000 < 0)::INTEGER AS seconds
    FROM archive_bars
    WHERE dated
)
GROUP BY 1, 2

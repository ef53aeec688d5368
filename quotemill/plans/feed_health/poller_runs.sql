WITH paused AS (
    SELECT *, epoch_us(landed_at) - epoch_us(lag(landed_at) OVER in_time) AS pause,
        coalesce(pause > 600000000, true) AS starts
    FROM parsed_polls
    WINDOW in_time AS (PARTITION BY poller_id ORDER BY landed_at, poll_id)
)
SELECT poller_id, min(landed_at) AS run_start, max(landed_at) AS run_end,
    count(*) AS file_count,
    count(*) FILTER (coalesce(len(bars), 0) = 0) AS barless_files,
    coalesce(max(pause) FILTER (NOT starts), 0) // 1000 AS longest_pause_ms,
    max(pause) FILTER (starts) // 1000 AS downtime_ms
FROM (SELECT *, count_if(starts) OVER (PARTITION BY poller_id ORDER BY landed_at) AS run FROM paused)
GROUP BY poller_id, run

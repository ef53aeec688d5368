SELECT date_trunc('minute', f.landed_at) - to_minutes(back) AS window_start,
    date_trunc('minute', f.landed_at) + to_minutes(10 - back) AS window_end,
    count(DISTINCT poll_id) AS poll_count,
    count(*) FILTER (pos IS NULL) AS barless_polls,
    count(pos) AS bar_count,
    count(DISTINCT symbol) AS symbol_count,
    poll_count >= 10 AS rsi_ready
FROM poll_files f LEFT JOIN poll_bars USING (poll_id), range(10) AS steps(back)
WHERE file_text <> ''
GROUP BY 1, 2

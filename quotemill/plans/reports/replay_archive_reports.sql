SELECT analysis, window_start, window_end, symbol, metric, rank
FROM archive_reports
WHERE analysis <> 'rsi' OR window_start IN (
    SELECT date_trunc('minute', landed_at) - to_minutes(back)
    FROM landed_bars, range(10) AS steps(back)
    WHERE symbol IS NOT NULL
    GROUP BY 1
    HAVING count(DISTINCT poll_id) >= 10
)

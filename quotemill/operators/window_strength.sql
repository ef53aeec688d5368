-- The index in 10-minute windows on bar time, every minute, that have ten polls or more.
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, symbol,
    count(*) AS bar_count,
    sum(greatest(change, 0)) AS gains,
    sum(greatest(-change, 0)) AS losses,
    CASE WHEN gains = 0 THEN 0 ELSE 100 * gains / (gains + losses) END AS rsi,
    gains * 100000000000000000000 // greatest(gains + losses, 1) AS exact_rsi
FROM (
    SELECT *,
        close - lag(close) OVER (
            PARTITION BY window_start, symbol ORDER BY ts, close NULLS FIRST
        ) AS change,
        count(DISTINCT poll_id) OVER (PARTITION BY window_start) AS polls
    FROM (
        SELECT ts - to_minutes(back) AS window_start, symbol, ts, close, poll_id
        FROM archive_bars, range(10) AS steps(back)
        WHERE dated
    )
)
WHERE polls >= 10
GROUP BY 1, 2, 3

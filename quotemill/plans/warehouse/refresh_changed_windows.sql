WITH offered AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY symbol, ts ORDER BY landed_at DESC, is_change DESC
        ) = 1 AS survives
    FROM (
        SELECT symbol, ts, close, landed_at, false AS is_change FROM final_bars
        UNION ALL
        SELECT symbol, ts, close, landed_at, true FROM final_poll_bars
    )
)
SELECT time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back) AS window_start,
    time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(10 - back) AS window_end,
    symbol,
    count(*) FILTER (NOT is_change) AS old_bar_count,
    sum(close) FILTER (NOT is_change) / (old_bar_count * 1e4) AS old_avg_close,
    count(*) FILTER (survives) AS new_bar_count,
    sum(close) FILTER (survives) / (new_bar_count * 1e4) AS new_avg_close
FROM offered, range(0, 10, 5) AS steps(back)
GROUP BY 1, 2, 3
HAVING bool_or(is_change AND survives)

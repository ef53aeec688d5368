SELECT symbol, min(ts) AS start_ts, max(ts) AS end_ts, signal, count(*) AS bar_count,
    CASE WHEN signal = 'overbought' THEN max(rsi) ELSE min(rsi) END AS extreme_rsi,
    (arg_max(close, ts) - arg_min(close, ts)) / 1e4 AS price_change
FROM (
    SELECT *,
        bar_no - row_number() OVER (PARTITION BY symbol, trade_date, signal ORDER BY ts) AS episode
    FROM daily_rsi
    WHERE signal <> 'neutral'
)
GROUP BY symbol, trade_date, signal, episode

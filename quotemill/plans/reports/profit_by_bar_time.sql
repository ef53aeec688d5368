SELECT window_start, window_end, symbol, avg_close, avg_open, profit,
    row_number() OVER (
        PARTITION BY window_end ORDER BY exact_profit DESC NULLS LAST, symbol
    )::INTEGER AS rank
FROM archive_windows

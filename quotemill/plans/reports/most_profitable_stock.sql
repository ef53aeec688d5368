SELECT window_start, window_end, symbol, avg_close, avg_open, profit,
    count(*) OVER (PARTITION BY window_end) AS symbol_count
FROM archive_windows
QUALIFY row_number() OVER (
    PARTITION BY window_end ORDER BY exact_profit DESC NULLS LAST, symbol
) = 1

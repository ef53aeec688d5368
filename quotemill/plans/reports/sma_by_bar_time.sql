SELECT window_start, window_end, symbol, bar_count, avg_close AS avg_closing_price,
    row_number() OVER (
        PARTITION BY window_end ORDER BY exact_close DESC NULLS LAST, symbol
    )::INTEGER AS rank
FROM archive_windows

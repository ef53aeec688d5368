SELECT window_start, window_end, symbol, total_volume,
    row_number() OVER (
        PARTITION BY window_end ORDER BY total_volume DESC NULLS LAST, symbol
    )::INTEGER AS rank
FROM archive_windows
WHERE tumbling

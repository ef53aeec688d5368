SELECT window_start, window_end, symbol, total_volume,
    lead(symbol) OVER by_volume AS runner_up,
    lead(total_volume) OVER by_volume AS runner_up_volume,
    (sum(total_volume) OVER (PARTITION BY window_end))::BIGINT AS window_volume
FROM archive_windows
WHERE tumbling
WINDOW by_volume AS (PARTITION BY window_end ORDER BY total_volume DESC NULLS LAST, symbol)
QUALIFY row_number() OVER by_volume = 1

SELECT window_start, window_end, symbol,
    gains / (bar_count * 1e4) AS avg_gain,
    losses / (bar_count * 1e4) AS avg_loss,
    rsi,
    row_number() OVER (PARTITION BY window_end ORDER BY exact_rsi DESC, symbol)::INTEGER AS rank
FROM archive_strength

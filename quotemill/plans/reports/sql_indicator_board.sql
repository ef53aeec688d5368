SELECT window_start, window_end, symbol, avg_close AS avg_closing_price, profit, rsi, total_volume
FROM archive_windows
LEFT JOIN archive_strength USING (window_start, window_end, symbol)
WHERE tumbling

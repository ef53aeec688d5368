SELECT window_start, window_end, symbol, bar_count, avg_close AS avg_closing_price, total_volume
FROM poll_reports
WHERE analysis = 'sma'

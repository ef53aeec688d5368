SELECT window_start, window_end, symbol, avg_close AS avg_closing_price, rank
FROM poll_reports
WHERE analysis = 'sma'

SELECT window_start, window_end, symbol, rsi, rank
FROM poll_reports
SEMI JOIN well_polled USING (window_start)
WHERE analysis = 'rsi'

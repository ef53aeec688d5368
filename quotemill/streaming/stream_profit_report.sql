SELECT window_start, window_end, symbol, avg_close, avg_open, profit, rank
FROM poll_reports
WHERE analysis = 'mps'

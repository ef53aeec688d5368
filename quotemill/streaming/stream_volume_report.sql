SELECT window_start, window_end, symbol, total_volume, rank
FROM poll_reports
WHERE analysis = 'hvt'

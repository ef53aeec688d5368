SELECT analysis, window_start, window_end, symbol, metric, rank
FROM poll_reports
WHERE analysis <> 'rsi' OR window_start IN (SELECT window_start FROM well_polled)

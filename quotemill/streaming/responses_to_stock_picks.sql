SELECT analysis, window_start, window_end, symbol, metric
FROM response_reports
WHERE analysis IN ('mps', 'hvt') AND rank = 1

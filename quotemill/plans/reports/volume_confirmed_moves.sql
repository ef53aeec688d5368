SELECT window_start, window_end, w.symbol,
    CASE WHEN profit > 0 THEN 'up' ELSE 'down' END AS direction,
    profit,
    total_volume / bar_count AS avg_volume,
    sum(b.volume) / count(*) AS baseline_volume
FROM final_windows w
JOIN final_bars b
    ON b.symbol = w.symbol AND b.ts >= window_start - INTERVAL 30 MINUTE AND b.ts < window_start
WHERE tumbling AND profit <> 0
GROUP BY window_start, window_end, w.symbol, profit, total_volume, bar_count
HAVING sum(b.volume) > 0 AND total_volume * count(*) >= 2 * sum(b.volume) * bar_count

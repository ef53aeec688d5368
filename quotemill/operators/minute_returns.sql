SELECT b.symbol, b.ts, (b.close - a.close) / a.close AS minute_return
FROM final_bars a
JOIN final_bars b ON b.symbol = a.symbol AND b.ts = a.ts + INTERVAL 1 MINUTE

SELECT r.trade_date, signal, horizon_minutes,
    count(*) AS case_count,
    count(*) FILTER (b.close > r.close) AS up_count,
    count(*) FILTER (b.close < r.close) AS down_count,
    avg((b.close - r.close) / r.close) AS mean_return
FROM (SELECT *, unnest([1, 5, 10]) AS horizon_minutes FROM daily_rsi) r
JOIN final_bars b ON b.symbol = r.symbol AND b.ts = r.ts + to_minutes(horizon_minutes)
GROUP BY ALL

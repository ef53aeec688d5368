SELECT poller_id, window_start, window_end,
    count(*) AS symbol_count,
    first(symbol ORDER BY exact_profit DESC, symbol) AS profit_symbol,
    max(w.profit) AS profit,
    first(symbol ORDER BY w.total_volume DESC, symbol) AS buy_symbol,
    max(w.total_volume) AS total_volume
FROM final_windows w
JOIN (SELECT DISTINCT poller_id, symbol FROM watchlists) USING (symbol)
WHERE tumbling
GROUP BY ALL

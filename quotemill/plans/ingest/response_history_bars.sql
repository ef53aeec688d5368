SELECT symbol, ts,
    open / 1e4 AS open, high / 1e4 AS high, low / 1e4 AS low, close / 1e4 AS close, volume,
    response_id, times_served
FROM final_response_bars
JOIN (
    SELECT symbol, ts, count(*) AS times_served FROM response_bars WHERE valid GROUP BY ALL
) USING (symbol, ts)

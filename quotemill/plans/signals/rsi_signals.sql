SELECT symbol, ts, close / 1e4 AS close, rsi, signal
FROM daily_rsi

SELECT poll_id, pos, symbol, ts, close / 1e4 AS close, volume
FROM archive_bars
WHERE symbol IN (SELECT symbol FROM watchlists)

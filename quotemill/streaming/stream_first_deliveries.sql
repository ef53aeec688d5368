SELECT symbol, ts,
    open / 1e4 AS open, high / 1e4 AS high, low / 1e4 AS low, close / 1e4 AS close, volume,
    poll_id, landed_at
FROM poll_bars
WHERE valid
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY landed_at, poll_id, pos) = 1

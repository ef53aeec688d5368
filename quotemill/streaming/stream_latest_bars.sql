SELECT symbol, ts,
    open / 1e4 AS open, high / 1e4 AS high, low / 1e4 AS low, close / 1e4 AS close, volume,
    landed_at,
    count(*) OVER (PARTITION BY symbol) AS bars_seen
FROM poll_bars
WHERE valid AND delay >= 0
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY ts DESC, landed_at DESC, poll_id DESC, pos DESC
) = 1

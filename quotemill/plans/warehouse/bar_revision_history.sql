SELECT symbol, ts, (row_number() OVER delivered)::INTEGER AS version_no,
    open / 1e4 AS open, high / 1e4 AS high, low / 1e4 AS low, close / 1e4 AS close, volume,
    landed_at AS valid_from,
    lead(landed_at) OVER delivered AS valid_to
FROM (
    SELECT * FROM archive_bars
    WHERE valid
    QUALIFY [open, high, low, close, volume] IS DISTINCT FROM lag([open, high, low, close, volume])
        OVER (PARTITION BY symbol, ts ORDER BY landed_at, poll_id, pos)
)
WINDOW delivered AS (PARTITION BY symbol, ts ORDER BY landed_at, poll_id, pos)

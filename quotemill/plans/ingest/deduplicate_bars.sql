SELECT symbol, ts,
    open / 1e4 AS open, high / 1e4 AS high, low / 1e4 AS low, close / 1e4 AS close, volume,
    landed_at, first_landed_at, deliveries, versions
FROM final_bars
JOIN (
    SELECT symbol, ts, min(landed_at) AS first_landed_at, count(*) AS deliveries,
        count(DISTINCT (open, high, low, close, volume)) AS versions
    FROM archive_bars
    WHERE valid
    GROUP BY ALL
) USING (symbol, ts)

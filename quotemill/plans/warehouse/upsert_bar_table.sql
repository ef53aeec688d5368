SELECT symbol, ts,
    open / 1e4 AS open, high / 1e4 AS high, low / 1e4 AS low, close / 1e4 AS close, volume,
    landed_at,
    CASE WHEN NOT is_change THEN 'kept'
        WHEN count(*) OVER (PARTITION BY symbol, ts) = 2 THEN 'updated'
        ELSE 'inserted' END AS merge_action
FROM (
    SELECT *, false AS is_change FROM final_bars
    UNION ALL BY NAME
    SELECT *, true AS is_change FROM final_poll_bars
)
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY landed_at DESC, is_change DESC) = 1

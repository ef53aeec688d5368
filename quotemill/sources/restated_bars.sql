-- The archive with new polls merged in, and with response history where both have nothing.
SELECT *
FROM (
    SELECT *, 0 AS step FROM final_bars
    UNION ALL BY NAME SELECT *, 1 AS step FROM final_poll_bars
    UNION ALL BY NAME SELECT *, 2 AS step FROM final_response_bars
)
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY step = 2, landed_at DESC, step DESC) = 1

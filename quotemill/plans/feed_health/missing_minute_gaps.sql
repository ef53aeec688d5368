SELECT symbol, ts + INTERVAL 1 MINUTE AS gap_start,
    lead(ts) OVER in_time - INTERVAL 1 MINUTE AS gap_end,
    date_diff('minute', ts, lead(ts) OVER in_time) - 1 AS missing_minutes,
    close / 1e4 AS close_before,
    lead(open) OVER in_time / 1e4 AS open_after
FROM final_bars
WHERE in_session
WINDOW in_time AS (PARTITION BY symbol, trade_date ORDER BY ts)
QUALIFY missing_minutes > 0

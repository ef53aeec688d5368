SELECT *, ts::DATE AS trade_date,
    isodow(ts) <= 5 AND ts::TIME >= TIME '09:30:00' AND ts::TIME < TIME '16:00:00' AS in_session
FROM $source
WHERE valid
QUALIFY row_number() OVER (
    PARTITION BY symbol, ts ORDER BY landed_at DESC, poll_id DESC, pos DESC
) = 1

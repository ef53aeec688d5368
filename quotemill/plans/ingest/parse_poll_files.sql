SELECT poll_id, coalesce(pos + 1, 0) AS bar_no, f.landed_at,
    CASE WHEN pos IS NOT NULL THEN 'bar' WHEN bars IS NOT NULL THEN 'no_bars'
        WHEN file_text = '' THEN 'blank' ELSE 'broken' END AS status,
    symbol, bar_time, ts,
    open / 1e4 AS open, high / 1e4 AS high, low / 1e4 AS low, close / 1e4 AS close, volume
FROM parsed_polls f
LEFT JOIN poll_bars USING (poll_id)

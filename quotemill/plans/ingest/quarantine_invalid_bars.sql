SELECT poll_id, pos, symbol, bar_time,
    CASE
        WHEN symbol IS NULL THEN 'no_symbol'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN open + high + low + close IS NULL THEN 'bad_price'
        WHEN coalesce(volume, -1) < 0 THEN 'bad_volume'
        ELSE 'bad_range'
    END AS reason
FROM archive_bars
WHERE NOT valid

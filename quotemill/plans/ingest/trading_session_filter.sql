SELECT poll_id, pos, symbol, ts, close / 1e4 AS close, volume,
    timezone('America/New_York', timezone('UTC', landed_at)) AS landed_eastern,
    landed_eastern >= ts::DATE + TIME '09:30:00'
        AND landed_eastern < ts::DATE + TIME '16:00:00' AS landed_in_session
FROM archive_bars
WHERE dated AND isodow(ts) <= 5 AND ts::TIME >= TIME '09:30:00' AND ts::TIME < TIME '16:00:00'

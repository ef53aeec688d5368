SELECT poll_id, pos::INTEGER AS pos, poller_id, landed_at,
    bar ->> 'symbol' AS symbol,
    bar ->> 'timestamp' AS bar_time,
    {
        'open': bar ->> '$.priceData.open', 'high': bar ->> '$.priceData.high',
        'low': bar ->> '$.priceData.low', 'close': bar ->> '$.priceData.close',
        'volume': bar ->> '$.priceData.volume'
    } AS price_data
FROM (SELECT *, unnest(bars) AS bar, unnest(range(len(bars))) AS pos FROM parsed_polls)

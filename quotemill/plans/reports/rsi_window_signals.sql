SELECT window_start, window_end, symbol, rsi,
    CASE WHEN 3 * gains > 7 * losses THEN 'overbought'
        WHEN gains = 0 OR 7 * gains < 3 * losses THEN 'oversold' ELSE 'neutral' END AS signal
FROM archive_strength

SELECT poll_id, len(bars) AS bar_count, bars[1].symbol AS first_symbol,
    bars[-1].symbol AS last_symbol, to_json(bars)::VARCHAR AS json_text
FROM (
    SELECT poll_id,
        list({'symbol': symbol, 'timestamp': bar_time, 'priceData': price_data} ORDER BY pos) AS bars
    FROM (SELECT DISTINCT * FROM landed_bars)
    GROUP BY poll_id
)

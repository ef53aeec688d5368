-- Series entries under the archive's column names, so that delivery order means the same.
SELECT response_id AS poll_id, 0 AS pos, fetched_at AS landed_at, response_id, symbol,
    entry.key AS bar_time,
    {
        'open': entry.value ->> '/1. open', 'high': entry.value ->> '/2. high',
        'low': entry.value ->> '/3. low', 'close': entry.value ->> '/4. close',
        'volume': entry.value ->> '/5. volume'
    } AS price_data
FROM (
    SELECT *, unnest(map_entries(TRY_CAST(series.value AS MAP(VARCHAR, JSON)))) AS entry
    FROM parsed_responses
)

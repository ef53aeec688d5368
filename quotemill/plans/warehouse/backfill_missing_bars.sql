SELECT symbol, trade_date,
    count(*) FILTER (NOT added) AS archived_bars,
    count(*) FILTER (added) AS added_bars,
    sum(volume)::BIGINT AS total_volume,
    sum(close) / (count(*) * 1e4) AS avg_close
FROM (
    SELECT symbol, trade_date, close, volume, false AS added FROM final_bars
    UNION ALL
    SELECT symbol, trade_date, close, volume, true
    FROM final_response_bars
    ANTI JOIN final_bars USING (symbol, ts)
)
GROUP BY ALL

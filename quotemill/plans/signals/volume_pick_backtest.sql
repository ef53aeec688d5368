SELECT p.window_start, p.window_end, p.symbol, p.total_volume,
    n.first_open / 1e4 AS entry_price,
    n.last_close / 1e4 AS exit_price,
    (n.last_close - n.first_open) / 1e4 AS profit,
    sum(coalesce(n.last_close - n.first_open, 0)) OVER (
        PARTITION BY p.window_start::DATE ORDER BY p.window_start
    ) / 1e4 AS running_profit
FROM (
    SELECT * FROM final_windows
    WHERE tumbling
    QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY total_volume DESC, symbol) = 1
) p
LEFT JOIN final_windows n ON n.symbol = p.symbol AND n.window_start = p.window_end

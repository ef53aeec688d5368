WITH leaders AS (
    SELECT * FROM final_windows
    QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY exact_profit DESC, symbol) = 1
), marked AS (
    SELECT *,
        (symbol, window_end - INTERVAL 5 MINUTE)
            IS DISTINCT FROM lag((symbol, window_end)) OVER (ORDER BY window_end) AS starts
    FROM leaders
)
SELECT min(window_end) AS first_window_end, max(window_end) AS last_window_end, symbol,
    count(*) AS window_count, max(profit) AS best_profit
FROM (SELECT *, count_if(starts) OVER (ORDER BY window_end) AS streak FROM marked)
GROUP BY symbol, streak

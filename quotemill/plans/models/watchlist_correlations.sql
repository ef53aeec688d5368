SELECT symbol_a, symbol_b, count(*) AS shared_minutes,
    CASE WHEN min(a.minute_return) < max(a.minute_return)
        AND min(b.minute_return) < max(b.minute_return)
        THEN corr(a.minute_return, b.minute_return) END AS correlation
FROM (
    SELECT DISTINCT x.symbol AS symbol_a, y.symbol AS symbol_b
    FROM watchlists x
    JOIN watchlists y ON x.poller_id = y.poller_id AND x.symbol < y.symbol
)
JOIN minute_returns a ON a.symbol = symbol_a
JOIN minute_returns b ON b.symbol = symbol_b AND b.ts = a.ts
GROUP BY ALL
HAVING count(*) >= 30

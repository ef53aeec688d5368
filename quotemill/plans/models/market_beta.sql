WITH paired AS (
    SELECT symbol, minute_return AS y,
        avg(minute_return) OVER (
            PARTITION BY ts ORDER BY symbol
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS x
    FROM minute_returns
)
SELECT symbol, count(*) AS minute_count,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN pow(corr(y, x), 2) END AS r_squared
FROM paired
WHERE x IS NOT NULL
GROUP BY symbol
HAVING count(*) >= 30

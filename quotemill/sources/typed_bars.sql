-- Prices in ten-thousandths, the delay in microseconds. A repeated local time is the earlier one.
SELECT *,
    symbol IS NOT NULL AND ts IS NOT NULL AS dated,
    coalesce(
        dated AND low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
        AND volume >= 0,
        false
    ) AS valid,
    epoch_us(landed_at) - least(
        epoch_us(timezone('America/New_York', ts)),
        epoch_us(timezone('America/New_York', ts - INTERVAL 1 HOUR)) + 3600000000
    ) AS delay
FROM (
    SELECT * EXCLUDE (prices),
        prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(bar_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:00')
                AND bar_time >= '0001' THEN TRY_CAST(bar_time AS TIMESTAMP) END AS ts,
            list_transform(
                [price_data.open, price_data.high, price_data.low, price_data.close],
                lambda price: CASE WHEN regexp_full_match(price, ' *-?\d{1,9}(\.\d{1,4})? *')
                    THEN (TRY_CAST(price AS DECIMAL(20, 4)) * 10000)::BIGINT END
            ) AS prices,
            CASE WHEN regexp_full_match(price_data.volume, ' *-?\d{1,12} *')
                THEN TRY_CAST(price_data.volume AS BIGINT) END AS volume
        FROM $source
    )
)

WITH sums AS (
    SELECT
        *,
        CAST(sum(greatest(daily_return_pct, 0)) OVER frame * 10000 AS HUGEINT) AS gains,
        CAST(sum(greatest(-daily_return_pct, 0)) OVER frame * 10000 AS HUGEINT) AS losses,
        nullif(CAST(ma_50 * 10000 AS BIGINT), 0) AS base,
        CAST(close * 10000 AS BIGINT) - base AS distance
    FROM {{daily_metrics}}
    WINDOW frame AS (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING)
)
SELECT
    date, symbol, open, high, low, close, volume, daily_return_pct, ma_20, ma_50, vol_ma_20,
    CAST(round(ma_20 + 2 * stddev_20, 2) AS DECIMAL(11, 2)) AS bb_upper,
    CAST(round(ma_20 - 2 * stddev_20, 2) AS DECIMAL(11, 2)) AS bb_lower,
    CAST(if(losses = 0, 10000, (20000 * gains + gains + losses) // (2 * (gains + losses))) * 0.01 AS DECIMAL(5, 2))
        AS rsi_14,
    CASE
        WHEN losses = 0 OR 3 * gains > 7 * losses THEN 'Overbought'
        WHEN 7 * gains < 3 * losses THEN 'Oversold'
        ELSE 'Neutral'
    END AS rsi_signal,
    CASE
        WHEN ma_50 < ma_20 AND ma_20 < close THEN 'Bullish'
        WHEN ma_50 > ma_20 AND ma_20 > close THEN 'Bearish'
        ELSE 'Neutral'
    END AS trend_signal,
    CAST((20000 * distance + sign(distance) * base) // (2 * base) * 0.01 AS DECIMAL(18, 2)) AS pct_from_ma50
FROM sums

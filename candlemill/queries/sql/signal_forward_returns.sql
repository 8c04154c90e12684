WITH bars AS (
    SELECT *, CAST(close * 10000 AS BIGINT) AS base, unnest([1, 5, 20]) AS horizon FROM {{technical_indicators}}
),
ahead AS (SELECT *, lead(base, horizon) OVER (PARTITION BY symbol, horizon ORDER BY date) - base AS distance FROM bars),
moves AS (SELECT *, (2000000 * distance + sign(distance) * base) // (2 * base) AS move FROM ahead)
SELECT
    rsi_signal, trend_signal, horizon,
    count(*) AS observations,
    count(*) FILTER (move > 0) AS positive_count,
    CAST((2 * sum(move) + sign(sum(move)) * count(*)) // (2 * count(*)) * 0.0001 AS DECIMAL(18, 4)) AS mean_return,
    CAST(list(move ORDER BY move)[(count(*) + 1) // 2] * 0.0001 AS DECIMAL(18, 4)) AS median_return
FROM moves
WHERE move IS NOT NULL
GROUP BY ALL

WITH periods AS (
    SELECT
        symbol, grain,
        CAST(date_trunc(grain, date) AS DATE) AS period_start,
        first(open ORDER BY date) AS open,
        max(high) AS high,
        min(low) AS low,
        last(close ORDER BY date) AS close,
        CAST(sum(volume) AS DECIMAL(38, 0)) AS volume,
        count(*) AS bar_count
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM {{stage_prices}})
    GROUP BY ALL
),
paired AS (
    SELECT
        *,
        CAST(lag(close) OVER (PARTITION BY symbol, grain ORDER BY period_start) * 10000 AS BIGINT) AS base,
        CAST(close * 10000 AS BIGINT) - base AS distance
    FROM periods
)
SELECT
    * EXCLUDE (base, distance),
    CAST((2000000 * distance + sign(distance) * base) // (2 * base) * 0.0001 AS DECIMAL(18, 4)) AS return_pct
FROM paired

WITH signals AS (
    SELECT
        date, symbol,
        CAST(close * 10000 AS BIGINT) AS ticks,
        unnest(['rsi', 'trend']) AS indicator,
        unnest([rsi_signal, trend_signal]) AS signal
    FROM {{technical_indicators}}
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY symbol, indicator ORDER BY date)
            - row_number() OVER (PARTITION BY symbol, indicator, signal ORDER BY date) AS island
    FROM signals
),
episodes AS (
    SELECT
        symbol, indicator, min(date) AS start_date, max(date) AS end_date, signal, count(*) AS bar_count,
        arg_min(ticks, date) AS base,
        arg_max(ticks, date) - base AS distance
    FROM islands
    GROUP BY symbol, indicator, signal, island
)
SELECT
    * EXCLUDE (base, distance),
    CAST((2000000 * distance + sign(distance) * base) // (2 * base) * 0.0001 AS DECIMAL(18, 4)) AS change_pct,
    lead(signal) OVER (PARTITION BY symbol, indicator ORDER BY start_date) AS next_signal
FROM episodes

WITH extremes AS (
    SELECT
        date, symbol, ticks,
        max(ticks) OVER past AS top,
        min(ticks) OVER past AS bottom,
        arg_max(date, (ticks, date)) OVER past AS high_date,
        max(ticks) OVER earlier AS earlier_top
    FROM {{bar_returns}}
    WINDOW
        past AS (PARTITION BY symbol ORDER BY date RANGE INTERVAL 364 DAYS PRECEDING),
        earlier AS (
            PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
        )
)
SELECT
    date, symbol,
    CAST(top * 0.0001 AS DECIMAL(12, 4)) AS high_52w,
    CAST(bottom * 0.0001 AS DECIMAL(12, 4)) AS low_52w,
    high_date,
    CAST((20000 * (ticks - top) - top) // (2 * top) * 0.01 AS DECIMAL(18, 2)) AS pct_from_high,
    CAST((20000 * (ticks - bottom) + bottom) // (2 * bottom) * 0.01 AS DECIMAL(18, 2)) AS pct_from_low,
    (ticks > earlier_top) IS TRUE AS is_new_high
FROM extremes

WITH bars AS (
    SELECT date, symbol, ticks, daily_return_pct, coalesce(loaded_at, TIMESTAMP '-infinity') AS loaded
    FROM {{bar_returns}} JOIN bronze_stock_prices USING (date, symbol)
),
known AS (
    SELECT bar.*, max(earlier.date) AS known_prev_date, arg_max(earlier.ticks, earlier.date) AS base
    FROM bars AS bar
    LEFT JOIN bars AS earlier
        ON earlier.symbol = bar.symbol AND earlier.date < bar.date AND earlier.loaded <= bar.loaded
    GROUP BY ALL
)
SELECT
    date, symbol, known_prev_date,
    CAST((2000000 * (ticks - base) + sign(ticks - base) * base) // (2 * base) * 0.0001 AS DECIMAL(18, 4))
        AS first_return_pct,
    daily_return_pct AS final_return_pct,
    first_return_pct IS DISTINCT FROM daily_return_pct AS restated
FROM known

WITH splits AS (
    SELECT
        replace(ticker, '.NS', '') AS stock,
        CAST(date AT TIME ZONE 'Asia/Kolkata' AS DATE) AS day,
        arg_max(stock_splits, quote_id) AS ratio
    FROM daily_quotes
    WHERE isfinite(stock_splits) AND stock_splits > 0
    GROUP BY ALL
),
factors AS (
    SELECT date, symbol, close, volume, coalesce(product(ratio), 1) AS factor
    FROM bronze_stock_prices
    LEFT JOIN splits ON stock = symbol AND day > date AND day > coalesce(CAST(loaded_at AS DATE), date)
    WHERE close > 0 AND high >= low
    GROUP BY ALL
)
SELECT
    date, symbol, factor,
    close / factor AS adj_close,
    volume * factor AS adj_volume,
    100 * (close / factor / lag(close / factor) OVER (PARTITION BY symbol ORDER BY date) - 1) AS adj_return_pct
FROM factors

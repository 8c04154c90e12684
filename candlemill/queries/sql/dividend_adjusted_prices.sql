WITH payments AS (
    SELECT
        replace(ticker, '.NS', '') AS stock,
        CAST(date AT TIME ZONE 'Asia/Kolkata' AS DATE) AS day,
        arg_max(1 - dividends / close, quote_id) AS ratio
    FROM daily_quotes
    WHERE isfinite(close) AND dividends > 0 AND dividends < close
    GROUP BY ALL
),
factors AS (
    SELECT date, symbol, open, high, low, close, count(ratio) AS dividend_count, coalesce(product(ratio), 1) AS factor
    FROM bronze_stock_prices
    LEFT JOIN payments ON stock = symbol AND day > date AND day > coalesce(CAST(loaded_at AS DATE), date)
    WHERE close > 0 AND high >= low
    GROUP BY ALL
)
SELECT
    date, symbol, dividend_count, factor,
    open * factor AS adj_open, high * factor AS adj_high, low * factor AS adj_low, close * factor AS adj_close,
    100 * (close * factor / lag(close * factor) OVER (PARTITION BY symbol ORDER BY date) - 1) AS adj_return_pct
FROM factors

WITH reports AS (
    SELECT
        quote_id, run_date,
        CAST(date AT TIME ZONE 'Asia/Kolkata' AS DATE) AS day,
        replace(ticker, '.NS', '') AS stock,
        unnest(['split', 'dividend']) AS action,
        unnest([stock_splits, dividends]) AS reported
    FROM daily_quotes
),
actions AS (
    SELECT day, stock, action, arg_max(reported, quote_id) AS amount, min(run_date) AS first_reported
    FROM reports
    WHERE day IS NOT NULL AND isfinite(reported) AND reported > 0
    GROUP BY ALL
)
SELECT
    day AS date, stock AS symbol, action, amount, first_reported,
    (
        SELECT count(*)
        FROM bronze_stock_prices AS bars
        WHERE bars.symbol = stock AND bars.date < day AND (CAST(loaded_at AS DATE) >= day) IS NOT TRUE
    ) AS stale_bars
FROM actions

-- Every row of the daily feed, repeats included, in the stored types.
WITH raw_bars AS (
    SELECT
        quote_id, run_date, ticker,
        ticker IN (SELECT ticker FROM ticker_universe WHERE list_name = 'daily') AS is_listed,
        CAST(date AT TIME ZONE 'Asia/Kolkata' AS DATE) AS date,
        replace(ticker, '.NS', '') AS symbol,
        open, high, low, close, volume
    FROM daily_quotes
)
SELECT
    *,
    CASE
        WHEN NOT is_listed THEN 'unlisted'
        WHEN date IS NULL THEN 'no_date'
        WHEN length(symbol) > 20 THEN 'long_symbol'
        WHEN overflows THEN 'overflow'
        ELSE 'ok'
    END AS status,
    coalesce(is_listed AND run_date - date IN (1, 2), false) AS is_offered
FROM {{stored_numbers}}

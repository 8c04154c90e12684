WITH listed AS (SELECT replace(ticker, '.NS', '') AS symbol, list_name FROM ticker_universe),
stocks AS (SELECT symbol FROM listed UNION SELECT symbol FROM sector_map UNION SELECT symbol FROM bronze_stock_prices)
SELECT *
FROM (
    SELECT
        symbol,
        symbol IN (SELECT symbol FROM listed WHERE list_name = 'backfill') AS in_backfill,
        symbol IN (SELECT symbol FROM listed WHERE list_name = 'daily') AS in_daily,
        (SELECT count(DISTINCT sector) FROM sector_map WHERE symbol = stocks.symbol) AS sector_count,
        (SELECT count(*) FROM bronze_stock_prices WHERE symbol = stocks.symbol) AS stored_rows
    FROM stocks
)
WHERE NOT in_backfill OR NOT in_daily OR sector_count <> 1 OR stored_rows = 0

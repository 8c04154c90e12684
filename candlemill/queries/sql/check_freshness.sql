WITH latest AS (SELECT max(date) FROM bronze_stock_prices WHERE date <= DATE '2025-01-02')
SELECT
    DATE '2025-01-02' AS as_of,
    count(*) AS total_rows,
    count(DISTINCT symbol) AS symbol_count,
    count(*) FILTER (date = DATE '2025-01-02') AS today_rows,
    today_rows = 0 AS is_stale,
    (FROM latest) AS latest_date,
    count(*) FILTER (date = (FROM latest)) AS latest_rows
FROM bronze_stock_prices

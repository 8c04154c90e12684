SELECT
    days.date, days.symbol, close,
    if(days.date = source_date, volume, 0) AS volume,
    source_date,
    row_number() OVER (PARTITION BY days.symbol, source_date ORDER BY days.date) - 1 AS stale_sessions
FROM {{stock_sessions}} AS days
JOIN bronze_stock_prices AS bars ON bars.symbol = days.symbol AND bars.date = source_date
QUALIFY days.date <= max(source_date) OVER (PARTITION BY days.symbol)

SELECT
    CAST(row_number() OVER (ORDER BY move DESC, symbol) AS INTEGER) AS position,
    date, symbol, sector, close, daily_return_pct
FROM {{sector_returns}}
WHERE move IS NOT NULL AND date = (SELECT max(date) FROM {{stage_prices}})
QUALIFY position <= 10

SELECT date, symbol, open, high, low, close, volume
FROM bronze_stock_prices
UNION ALL
SELECT * EXCLUDE (quote_id)
FROM {{insert_if_absent}}

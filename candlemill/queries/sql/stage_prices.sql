SELECT date, symbol, open, high, low, close, volume
FROM bronze_stock_prices
WHERE close > 0 AND high >= low

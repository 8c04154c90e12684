SELECT date, symbol, open, high, low, close, volume
FROM {database}.bronze_stock_prices
WHERE close > 0 AND high >= low AND date IS NOT NULL AND symbol IS NOT NULL

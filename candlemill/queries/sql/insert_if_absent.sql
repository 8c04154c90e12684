SELECT date, symbol, open, high, low, close, volume, quote_id
FROM {{normalize_quotes}} ANTI JOIN bronze_stock_prices USING (date, symbol)
WHERE status = 'ok'
QUALIFY quote_id = min(quote_id) OVER (PARTITION BY date, symbol)

SELECT DISTINCT quote_id, date, symbol, open, high, low, close, volume, status
FROM {{converted_quotes}}

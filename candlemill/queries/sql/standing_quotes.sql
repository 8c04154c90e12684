-- The latest valid quote of each bar.
SELECT * EXCLUDE (status)
FROM {{normalize_quotes}}
WHERE status = 'ok' AND close > 0 AND high >= low
QUALIFY quote_id = max(quote_id) OVER (PARTITION BY date, symbol)

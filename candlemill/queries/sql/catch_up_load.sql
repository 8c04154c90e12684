SELECT
    date, symbol, open, high, low, close, volume, quote_id,
    if(bool_or(is_offered) OVER (PARTITION BY date, symbol), 'failed_run', 'outside_lookback') AS reason
FROM {{converted_quotes}} ANTI JOIN {{daily_load}} USING (date, symbol)
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY quote_id) = 1

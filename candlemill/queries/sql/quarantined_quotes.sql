SELECT DISTINCT
    quote_id, run_date, ticker, checked.date,
    nullif(raw.open, 'NaN') AS open,
    nullif(raw.high, 'NaN') AS high,
    nullif(raw.low, 'NaN') AS low,
    nullif(raw.close, 'NaN') AS close,
    nullif(raw.volume, 'NaN') AS volume,
    status AS reason
FROM daily_quotes AS raw JOIN {{normalize_quotes}} AS checked USING (quote_id)
WHERE status NOT IN ('ok', 'unlisted')

SELECT
    source, source_id, date, symbol,
    nullif(open, 'NaN') AS open,
    nullif(high, 'NaN') AS high,
    nullif(low, 'NaN') AS low,
    nullif(close, 'NaN') AS close,
    nullif(volume, 'NaN') AS volume
FROM (
    SELECT 'download' AS source, download_id AS source_id, date, symbol, open, high, low, close, volume
    FROM {{unpivot_history}}
    UNION ALL
    SELECT
        'daily', quote_id, CAST(date AT TIME ZONE 'Asia/Kolkata' AS DATE), replace(ticker, '.NS', ''),
        open, high, low, close, volume
    FROM daily_quotes
    UNION ALL
    SELECT 'file', file_id, date, replace(ticker, '.NS', ''), open, high, low, close, volume
    FROM {{checked_records}}
    WHERE is_sound AND record_no > 0
)

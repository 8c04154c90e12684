SELECT file_id, record_no, date, replace(ticker, '.NS', '') AS symbol, open, high, low, close, volume
FROM {{checked_records}}
WHERE is_sound AND date IN (DATE '2024-12-31', DATE '2025-01-01')
    AND file_id IN (
        SELECT file_id FROM quote_files WHERE CAST(landed_at AT TIME ZONE 'Asia/Kolkata' AS DATE) = '2025-01-02'
    )
    AND ticker IN (SELECT ticker FROM ticker_universe WHERE list_name = 'daily')

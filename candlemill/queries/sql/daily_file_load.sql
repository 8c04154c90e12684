WITH files AS (
    SELECT file_id, symbol, status, CAST(landed_at AT TIME ZONE 'Asia/Kolkata' AS DATE) AS run_date
    FROM {{load_landed_files}} JOIN quote_files USING (file_id)
),
raw_bars AS {{checked_records}},
offers AS (
    SELECT *
    FROM {{stored_numbers}} JOIN files USING (file_id)
    WHERE status = 'loaded' AND record_no > 0 AND run_date - date IN (1, 2)
),
store AS (
    SELECT date, close, CAST(NULL AS DATE) AS inserted_on FROM bronze_stock_prices
    UNION ALL
    SELECT date, close, run_date
    FROM offers ANTI JOIN bronze_stock_prices USING (date, symbol)
    QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY run_date, file_id, record_no) = 1
),
runs AS (
    SELECT
        run_date,
        count(*) FILTER (status != 'unlisted') AS file_count,
        count(*) FILTER (status NOT IN ('unlisted', 'loaded')) AS skipped_files
    FROM files
    GROUP BY run_date
),
offered AS (SELECT run_date, count(*) AS records, count(DISTINCT symbol) AS symbols FROM offers GROUP BY run_date)
SELECT
    run_date, if(records IS NULL, 'empty', 'loaded') AS status, file_count, skipped_files,
    coalesce(records, 0) AS offered_rows,
    coalesce(symbols, 0) AS offered_symbols,
    (SELECT count(*) FROM store WHERE inserted_on = run_date) AS inserted_rows,
    (SELECT coalesce(sum(close), 0) FROM store WHERE inserted_on = run_date) AS inserted_close,
    (SELECT count(*) FROM store WHERE (inserted_on > run_date) IS NOT TRUE) AS total_rows,
    (SELECT count(*) = 0 FROM store WHERE (inserted_on > run_date) IS NOT TRUE AND date = run_date) AS is_stale
FROM runs LEFT JOIN offered USING (run_date)

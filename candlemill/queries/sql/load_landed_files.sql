WITH raw_bars AS {{checked_records}},
records AS {{stored_numbers}},
per_file AS (
    SELECT file_id, bool_and(is_sound) AS is_sound, max(record_no) AS records, bool_or(overflows) AS overflows
    FROM records
    GROUP BY file_id
),
checked AS (
    SELECT
        file_id, records,
        replace(ticker, '.NS', '') AS symbol,
        CASE
            WHEN ticker NOT IN (SELECT ticker FROM ticker_universe WHERE list_name = 'daily') THEN 'unlisted'
            WHEN len(lines) > 0 AND is_sound IS NOT TRUE THEN 'corrupt'
            WHEN coalesce(records, 0) = 0 THEN 'empty'
            WHEN length(symbol) > 20 OR overflows THEN 'unstorable'
            ELSE 'loaded'
        END AS status
    FROM {{file_lines}} LEFT JOIN per_file USING (file_id)
),
winners AS (
    SELECT file_id, volume
    FROM records JOIN checked USING (file_id) ANTI JOIN bronze_stock_prices USING (date, symbol)
    WHERE status = 'loaded' AND record_no > 0
    QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY file_id, record_no) = 1
)
SELECT
    file_id, symbol, status,
    CAST(if(status IN ('loaded', 'unstorable'), records, 0) AS BIGINT) AS record_count,
    count(winners.file_id) AS inserted_rows,
    CAST(coalesce(sum(volume), 0) AS DECIMAL(38, 0)) AS inserted_volume
FROM checked LEFT JOIN winners USING (file_id)
GROUP BY ALL

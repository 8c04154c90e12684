WITH fresh AS (
    SELECT date, symbol, close AS fresh_close
    FROM {{checked_download_bars}}
    WHERE date IS NOT NULL AND close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY download_id DESC, close DESC) = 1
),
store AS (
    SELECT id, date, symbol, close AS stored_close
    FROM bronze_stock_prices
    WHERE date BETWEEN DATE '2024-01-03' AND DATE '2025-01-01' AND symbol IN (SELECT symbol FROM fresh)
)
SELECT
    date, symbol,
    CASE WHEN id IS NULL THEN 'not_stored' WHEN fresh_close IS NULL THEN 'not_downloaded' ELSE 'different' END
        AS status,
    stored_close, fresh_close
FROM fresh FULL JOIN store USING (date, symbol)
WHERE stored_close IS NULL OR fresh_close IS NULL OR stored_close <> fresh_close

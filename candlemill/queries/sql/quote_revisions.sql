WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY date, symbol ORDER BY quote_id)
            - row_number() OVER (PARTITION BY date, symbol, open, high, low, close, volume ORDER BY quote_id) AS island
    FROM {{normalize_quotes}}
    WHERE status = 'ok'
)
SELECT
    date, symbol,
    CAST(row_number() OVER bar AS INTEGER) AS version,
    open, high, low, close, volume,
    min(quote_id) AS first_quote_id,
    count(*) AS quote_count,
    lead(min(quote_id)) OVER bar AS replaced_by
FROM islands
GROUP BY date, symbol, open, high, low, close, volume, island
WINDOW bar AS (PARTITION BY date, symbol ORDER BY min(quote_id))

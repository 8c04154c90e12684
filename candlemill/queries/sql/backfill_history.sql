WITH sound AS (
    SELECT *
    FROM {{checked_download_bars}}
    QUALIFY NOT bool_or(
        date IS NULL OR list_min(raw_prices) <= 0 OR raw_prices[2] < raw_prices[3]
        OR length(symbol) > 20 OR overflows OR is_repeated
    ) OVER (PARTITION BY download_id)
)
SELECT date, symbol, open, high, low, close, volume
FROM sound
WHERE download_id NOT IN (
    SELECT later.download_id
    FROM sound AS later JOIN sound AS earlier USING (date, symbol)
    WHERE earlier.download_id < later.download_id
)

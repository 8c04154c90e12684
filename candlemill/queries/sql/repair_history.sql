WITH sound AS (
    SELECT *
    FROM {{checked_download_bars}}
    QUALIFY NOT bool_or(
        date IS NULL OR list_min(raw_prices) <= 0 OR raw_prices[2] < raw_prices[3]
        OR length(symbol) > 20 OR overflows OR is_repeated
    ) OVER (PARTITION BY download_id)
),
fresh AS (
    SELECT date, symbol, [open, high, low, close] AS new_prices, volume AS new_volume
    FROM sound
    QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY download_id DESC) = 1
),
old AS (SELECT date, symbol, [open, high, low, close] AS old_prices, volume AS old_volume FROM bronze_stock_prices),
anchors AS (
    SELECT
        date AS day, symbol AS stock,
        CAST(new_prices[4] * 10000 AS HUGEINT) AS a, CAST(old_prices[4] * 10000 AS HUGEINT) AS b
    FROM fresh JOIN old USING (date, symbol)
    WHERE a > 0 AND b > 0
),
rescaled AS (
    SELECT *, [(2 * CAST(price * 10000 AS HUGEINT) * a + sign(price) * b) // (2 * b) FOR price IN old_prices] AS ticks
    FROM (FROM old FULL JOIN fresh USING (date, symbol)) ASOF LEFT JOIN anchors ON stock = symbol AND date < day
),
numbers AS (
    SELECT
        *,
        CASE
            WHEN new_prices IS NOT NULL THEN new_prices
            WHEN a IS NULL THEN old_prices
            ELSE [TRY_CAST(CAST(count AS DECIMAL(30, 0)) * 0.0001 AS DECIMAL(12, 4)) FOR count IN ticks]
        END AS prices,
        if(new_prices IS NULL, old_volume, new_volume) AS volume
    FROM rescaled
),
repaired AS (
    SELECT
        date, symbol, prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close, volume,
        CASE
            WHEN old_prices IS NULL THEN 'inserted'
            WHEN prices IS NOT DISTINCT FROM old_prices AND volume IS NOT DISTINCT FROM old_volume THEN 'kept'
            WHEN new_prices IS NOT NULL THEN 'replaced'
            ELSE 'rescaled'
        END AS action
    FROM numbers
)
SELECT repaired.*, daily_return_pct, sector_avg_return
FROM repaired
LEFT JOIN (WITH bronze_stock_prices AS (FROM repaired) FROM {{sector_performance}}) USING (date, symbol)

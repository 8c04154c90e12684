WITH newest AS (
    SELECT symbol, date, quote_id, close, volume, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close
    FROM {{standing_quotes}}
    QUALIFY date = max(date) OVER (PARTITION BY symbol)
),
paired AS (
    SELECT *, CAST(prev_close * 10000 AS BIGINT) AS base, CAST(close * 10000 AS BIGINT) - base AS distance FROM newest
)
SELECT
    * EXCLUDE (base, distance),
    CAST((2000000 * distance + sign(distance) * base) // (2 * base) * 0.0001 AS DECIMAL(18, 4)) AS change_pct
FROM paired

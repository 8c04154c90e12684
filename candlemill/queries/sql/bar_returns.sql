-- Valid bars with their returns. DuckDB divides decimals as doubles, so these files count in ticks of 0.0001 and
-- take a / b, half away from zero, as (2 * a + sign(a) * b) // (2 * b).
WITH paired AS (
    SELECT
        *,
        CAST(close * 10000 AS BIGINT) AS ticks,
        lag(CAST(close * 10000 AS BIGINT)) OVER stock AS prev_ticks,
        row_number() OVER stock AS bar_no
    FROM {{stage_prices}}
    WINDOW stock AS (PARTITION BY symbol ORDER BY date)
)
SELECT
    *,
    (2000000 * (ticks - prev_ticks) + sign(ticks - prev_ticks) * prev_ticks) // (2 * prev_ticks) AS move,
    CAST(move * 0.0001 AS DECIMAL(18, 4)) AS daily_return_pct
FROM paired

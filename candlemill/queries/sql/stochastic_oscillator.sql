SELECT *, avg(percent_k) OVER (PARTITION BY symbol ORDER BY date ROWS 2 PRECEDING) AS percent_d
FROM (
    SELECT
        date, symbol,
        100 * (close - min(least(low, close)) OVER frame)
            / nullif(max(greatest(high, close)) OVER frame - min(least(low, close)) OVER frame, 0) AS percent_k
    FROM {{stage_prices}}
    WINDOW frame AS (PARTITION BY symbol ORDER BY date ROWS 13 PRECEDING)
)

WITH paired AS (
    SELECT
        date, symbol, move,
        (2 * sum(move) OVER day + sign(sum(move) OVER day) * count(*) OVER day) // (2 * count(*) OVER day) AS market
    FROM {{bar_returns}}
    WHERE daily_return_pct BETWEEN -20 AND 20
    WINDOW day AS (PARTITION BY date)
),
frames AS (
    SELECT
        *,
        count(*) OVER frame = 50 AND min(market) OVER frame < max(market) OVER frame AS is_defined,
        min(move) OVER frame = max(move) OVER frame AS is_flat,
        regr_slope(move, market) OVER frame AS slope,
        corr(move, market) OVER frame AS pearson
    FROM paired
    WINDOW frame AS (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING)
)
SELECT
    date, symbol,
    CAST(market * 0.0001 AS DECIMAL(18, 4)) AS market_return,
    CASE WHEN is_defined THEN if(is_flat, 0, slope) END AS beta,
    CASE WHEN is_defined AND NOT is_flat THEN pearson END AS correlation
FROM frames

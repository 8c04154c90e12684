WITH sided AS (
    SELECT *, CASE WHEN close > bb_upper THEN 'upper' WHEN close < bb_lower THEN 'lower' END AS side
    FROM {{technical_indicators}}
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY symbol ORDER BY date)
            - row_number() OVER (PARTITION BY symbol, side ORDER BY date) AS island
    FROM sided
)
SELECT
    date, symbol, side, close,
    if(side = 'upper', bb_upper, bb_lower) AS band,
    rsi_14,
    CASE WHEN vol_ma_20 > 0 THEN volume / vol_ma_20 END AS volume_ratio,
    count(*) OVER episode AS bars_outside
FROM islands
WHERE side IS NOT NULL
WINDOW episode AS (PARTITION BY symbol, side, island)
QUALIFY date = min(date) OVER episode

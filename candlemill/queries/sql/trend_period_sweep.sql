WITH lengths AS (SELECT *, unnest([5, 10, 20, 50, 100, 200]) AS bars FROM {{bar_returns}}),
averages AS (
    SELECT *, (2 * sum(ticks) OVER frame + 100 * count(*) OVER frame) // (200 * count(*) OVER frame) * 100 AS average
    FROM lengths
    WINDOW frame AS (PARTITION BY symbol, bars ORDER BY date ROWS bars - 1 PRECEDING)
),
flags AS (
    SELECT
        symbol, f.bars AS fast, s.bars AS slow, f.daily_return_pct,
        f.ticks > f.average AND f.average > s.average AS is_bullish,
        lag(f.ticks > f.average AND f.average > s.average, 1, false)
            OVER (PARTITION BY symbol, f.bars, s.bars ORDER BY date) AS was_bullish
    FROM averages AS f JOIN averages AS s USING (date, symbol)
    WHERE f.bars <= 20 AND s.bars >= 50
)
SELECT
    symbol, fast, slow,
    count(*) FILTER (is_bullish) AS bullish_bars,
    count(*) FILTER (is_bullish AND NOT was_bullish) AS entry_count,
    CAST(coalesce(sum(daily_return_pct) FILTER (was_bullish), 0) AS DECIMAL(28, 4)) AS next_return_sum
FROM flags
GROUP BY ALL

-- Every session from each stock's first bar on, with the date of the stock's latest bar up to it.
WITH bars AS {{stage_prices}},
due AS (SELECT symbol, unnest((SELECT list(DISTINCT date) FROM bars)) AS date FROM (SELECT DISTINCT symbol FROM bars))
SELECT date, symbol, max(bars.date) OVER (PARTITION BY symbol ORDER BY date) AS source_date
FROM due LEFT JOIN bars USING (date, symbol)
QUALIFY source_date IS NOT NULL

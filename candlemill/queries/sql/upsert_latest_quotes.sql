WITH candidates AS {{standing_quotes}}
SELECT date, symbol, open, high, low, close, volume, 'kept' AS action
FROM bronze_stock_prices ANTI JOIN candidates USING (date, symbol)
UNION ALL
SELECT
    date, symbol, c.open, c.high, c.low, c.close, c.volume,
    CASE
        WHEN s.id IS NULL THEN 'inserted'
        WHEN (c.open, c.high, c.low, c.close, c.volume) IS DISTINCT FROM (s.open, s.high, s.low, s.close, s.volume)
            THEN 'updated'
        ELSE 'kept'
    END
FROM candidates AS c LEFT JOIN bronze_stock_prices AS s USING (date, symbol)

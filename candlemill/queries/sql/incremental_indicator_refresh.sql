WITH old_rows AS (SELECT * FROM bronze_stock_prices WHERE (loaded_at >= TIMESTAMP '2024-12-30') IS NOT TRUE),
old_mart AS (WITH bronze_stock_prices AS (FROM old_rows) SELECT * FROM {{technical_indicators}}),
changes AS (FROM {{technical_indicators}} EXCEPT FROM old_mart)
SELECT changes.*, if(old_mart.symbol IS NULL, 'inserted', 'updated') AS change
FROM changes LEFT JOIN old_mart USING (date, symbol)

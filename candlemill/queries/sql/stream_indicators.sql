WITH loaded AS {{ingest_stream}}
SELECT * FROM (WITH bronze_stock_prices AS (FROM loaded) SELECT * FROM {{technical_indicators}})

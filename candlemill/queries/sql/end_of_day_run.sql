WITH one_run AS (SELECT * FROM daily_quotes WHERE run_date = DATE '2025-01-02'),
loaded AS (WITH daily_quotes AS (FROM one_run) SELECT * FROM {{daily_load}})
SELECT * FROM (WITH bronze_stock_prices AS (FROM loaded) SELECT * FROM {{sector_performance}})

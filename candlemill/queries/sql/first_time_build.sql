WITH bronze_stock_prices AS {{backfill_history}}
SELECT * FROM {{sector_performance}}

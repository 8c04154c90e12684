SELECT sector, date, stock_count, sector_avg_return AS avg_return
FROM {{sector_days}}
QUALIFY date = max(date) OVER ()

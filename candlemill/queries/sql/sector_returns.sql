SELECT bars.*, sector
FROM {{bar_returns}} AS bars
LEFT JOIN (SELECT symbol, min(sector) AS sector FROM sector_map GROUP BY symbol) USING (symbol)

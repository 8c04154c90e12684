WITH moves AS (SELECT date, symbol, sector, move FROM {{sector_returns}} WHERE daily_return_pct BETWEEN -20 AND 20)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, sector, count(*) AS common_days, corr(a.move, b.move) AS correlation
FROM moves AS a JOIN moves AS b USING (sector, date)
WHERE a.symbol < b.symbol
GROUP BY ALL
HAVING common_days >= 60 AND isfinite(correlation) AND correlation >= 0.8

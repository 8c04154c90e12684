SELECT
    download_id, day AS date, replace(bar.ticker, '.NS', '') AS symbol,
    bar.open, bar.high, bar.low, bar.close, bar.volume
FROM (SELECT download_id, CAST(date AS DATE) AS day, unnest(bars) AS bar FROM history_quotes)
WHERE bar.ticker IN (SELECT ticker FROM ticker_universe WHERE list_name = 'backfill')
    AND NOT (isnan(bar.open) OR isnan(bar.high) OR isnan(bar.low) OR isnan(bar.close) OR isnan(bar.volume))
    AND (day IS NULL OR day BETWEEN DATE '2024-01-03' AND DATE '2025-01-01')

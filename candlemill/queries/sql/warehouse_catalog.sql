WITH built AS {{backfill_history}},
one_run AS (FROM daily_quotes WHERE run_date = DATE '2025-01-02'),
loaded AS (WITH bronze_stock_prices AS (FROM built), daily_quotes AS (FROM one_run) FROM {{daily_load}}),
updated AS (WITH bronze_stock_prices AS (FROM loaded) FROM {{ingest_stream}})
SELECT 'first_build' AS step, * FROM (WITH bronze_stock_prices AS (FROM built) FROM {{layer_figures}})
UNION ALL SELECT 'end_of_day', * FROM (WITH bronze_stock_prices AS (FROM loaded) FROM {{layer_figures}})
UNION ALL SELECT unnest(['update', 'compact']), *
FROM (WITH bronze_stock_prices AS (FROM updated) FROM {{layer_figures}})

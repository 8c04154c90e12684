WITH seen AS (SELECT run_date, ticker, bool_or(is_offered) AS is_good FROM {{converted_quotes}} GROUP BY ALL),
due AS (
    SELECT ticker, unnest((SELECT list(DISTINCT run_date) FROM daily_quotes)) AS run_date
    FROM (SELECT DISTINCT ticker FROM ticker_universe WHERE list_name = 'daily')
)
SELECT
    run_date, ticker,
    if(is_good IS NULL, 'no_data', 'outside_lookback') AS reason,
    max(run_date) FILTER (is_good) OVER (PARTITION BY ticker ORDER BY run_date) AS last_good_run
FROM due LEFT JOIN seen USING (run_date, ticker)
QUALIFY is_good IS NOT TRUE

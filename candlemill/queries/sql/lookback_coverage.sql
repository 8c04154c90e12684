WITH quotes AS (SELECT *, CASE WHEN run_date > date THEN run_date - date END AS delay FROM {{converted_quotes}}),
offers AS (FROM quotes ANTI JOIN bronze_stock_prices USING (date, symbol) WHERE status = 'ok'),
faults AS (SELECT run_date AS failed_run, delay AS fault_delay FROM quotes WHERE status IN ('long_symbol', 'overflow')),
needs AS (SELECT min(delay) AS need FROM offers GROUP BY date, symbol),
lookbacks AS (SELECT CAST(unnest(generate_series(1, max(delay))) AS INTEGER) AS days_back FROM quotes),
caught AS (
    SELECT days_back, count(DISTINCT (date, symbol)) AS bars_caught
    FROM lookbacks JOIN offers ON delay <= days_back
    ANTI JOIN faults ON failed_run = run_date AND fault_delay <= days_back
    GROUP BY days_back
),
counts AS (
    SELECT
        days_back,
        (SELECT count(*) FROM needs WHERE need = days_back) AS bars,
        (SELECT count(*) FROM needs WHERE need <= days_back) AS bars_offered,
        coalesce(bars_caught, 0) AS bars_caught
    FROM lookbacks LEFT JOIN caught USING (days_back)
    WHERE days_back <= (SELECT max(need) FROM needs)
    UNION ALL
    SELECT NULL, count(*), NULL, NULL FROM needs WHERE need IS NULL HAVING count(*) > 0
)
SELECT *, bars_caught / (SELECT count(*) FROM needs) AS share_caught
FROM counts

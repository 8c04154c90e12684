WITH accepted AS (
    SELECT *
    FROM {{converted_quotes}}
    WHERE is_offered
    QUALIFY bool_and(status = 'ok') OVER (PARTITION BY run_date)
)
SELECT date, symbol, open, high, low, close, volume, CAST(NULL AS DATE) AS inserted_on
FROM bronze_stock_prices
UNION ALL
SELECT date, symbol, open, high, low, close, volume, run_date
FROM accepted ANTI JOIN bronze_stock_prices USING (date, symbol)
QUALIFY row_number() OVER (PARTITION BY date, symbol ORDER BY run_date, quote_id) = 1

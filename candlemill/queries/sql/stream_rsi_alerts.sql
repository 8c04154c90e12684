WITH accepted AS (
    SELECT *
    FROM {{normalize_quotes}}
    WHERE status = 'ok' AND close > 0 AND high >= low
    QUALIFY (
        date <= max(date) OVER (PARTITION BY symbol ORDER BY quote_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ) IS NOT TRUE
),
signals AS (WITH bronze_stock_prices AS (FROM accepted) SELECT * FROM {{technical_indicators}})
SELECT date, symbol, quote_id, signals.close, rsi_14, rsi_signal, lag(rsi_signal) OVER stock AS previous_signal
FROM signals JOIN accepted USING (date, symbol)
WINDOW stock AS (PARTITION BY symbol ORDER BY date)
QUALIFY row_number() OVER stock >= 15 AND rsi_signal <> 'Neutral' AND rsi_signal <> previous_signal

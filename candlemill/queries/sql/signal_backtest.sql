WITH jumps AS (
    SELECT
        date, symbol,
        lag(adj_close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close,
        TRY_CAST(CAST(100 * (adj_close - prev_close) / prev_close AS VARCHAR) AS DECIMAL(18, 4)) AS true_return
    FROM {{split_adjusted_prices}}
    QUALIFY factor != lag(factor) OVER (PARTITION BY symbol ORDER BY date)
),
signals AS (
    SELECT
        date, symbol,
        CAST(CAST(coalesce(true_return, daily_return_pct) AS DECIMAL(30, 4)) * 10000 AS HUGEINT) AS move,
        unnest(['market', 'trend', 'oversold']) AS strategy,
        unnest([true, trend_signal = 'Bullish', rsi_signal = 'Oversold']) AS is_on
    FROM {{technical_indicators}} LEFT JOIN jumps USING (date, symbol)
),
positions AS (
    SELECT *, lag(is_on, 1, false) OVER stock AS is_held, lag(is_on, 2, false) OVER stock AS was_held
    FROM signals
    WINDOW stock AS (PARTITION BY strategy, symbol ORDER BY date)
),
days AS (
    SELECT
        date, strategy,
        count(*) FILTER (is_held) AS holdings,
        count(*) FILTER (is_held AND NOT was_held) AS entries,
        count(*) FILTER (is_held AND abs(move) > 200000) AS suspect_moves,
        sum(move) FILTER (is_held) AS total,
        nullif(count(move) FILTER (is_held), 0) AS n,
        CAST((2 * total + sign(total) * n) // (2 * n) * 0.0001 AS DECIMAL(18, 4)) AS mean_return
    FROM positions
    GROUP BY date, strategy
)
SELECT
    * EXCLUDE (total, n),
    100 * product(1 + coalesce(mean_return, 0) / 100) OVER (PARTITION BY strategy ORDER BY date) AS equity
FROM days

SELECT
    date, symbol, id,
    (close > 0 AND high >= low) IS NOT TRUE AS dropped_by_staging,
    (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR high < low OR close IS NULL) IS TRUE AS fails_gate,
    (open > high OR open < low OR close > high OR close < low) IS TRUE AS outside_range,
    (volume >= 0) IS NOT TRUE AS bad_volume,
    open IS NULL AS missing_open
FROM bronze_stock_prices
WHERE dropped_by_staging OR fails_gate OR outside_range OR bad_volume OR missing_open

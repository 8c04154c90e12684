"""Post-build data quality checks for the published layers. Parquet tables don't enforce constraints themselves."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.feed import MAX_SYMBOL_LENGTH, is_valid_bar
from candlemill.operators.indicators import (
    BEARISH,
    BULLISH,
    NEUTRAL,
    OVERBOUGHT,
    OVERSOLD,
)
from candlemill.operators.normalize import union_batches
from candlemill.schemas import BAR_KEY

# Row-level constraints for each layer, and key-level constraints across layers.
_STORE_RULES = {
    "store_keys_present": "id IS NOT NULL AND date IS NOT NULL AND symbol IS NOT NULL",
    "store_symbols_fit": f"length(symbol) <= {MAX_SYMBOL_LENGTH}",
}
_INDICATOR_RULES = {
    "rsi_in_range": "rsi_14 BETWEEN 0 AND 100",
    "bands_around_average": "(ma_20 BETWEEN bb_lower AND bb_upper) IS NOT FALSE",
    "rsi_signals_known": f"rsi_signal IN ('{OVERBOUGHT}', '{OVERSOLD}', '{NEUTRAL}')",
    "trend_signals_known": f"trend_signal IN ('{BULLISH}', '{BEARISH}', '{NEUTRAL}')",
}
_SECTOR_RULES = {
    "ranks_positive": "daily_return_rank >= 1",
    "sector_means_present": "daily_return_pct IS NULL OR sector_avg_return IS NOT NULL",
}
_KEY_RULES = {
    "store_keys_unique": "valid_rows + invalid_rows <= 1",
    "indicator_mart_current": "indicator_rows = valid_rows AND indicator_close <=> valid_close",
    "sector_mart_current": "sector_rows = valid_rows AND sector_close <=> valid_close",
}


def run_layer_checks(
    bronze: DataFrame, indicators: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Return one row per rule with the number of rows, ids or keys checked and the number of violations."""
    results = union_batches(
        _count_violations(bronze, _STORE_RULES),
        _count_violations(
            bronze.groupBy("id").count(), {"store_ids_unique": "count = 1"}
        ),
        _count_violations(indicators, _INDICATOR_RULES),
        _count_violations(sectors, _SECTOR_RULES),
        _count_violations(
            _aggregate_layers_by_key(bronze, indicators, sectors), _KEY_RULES
        ),
    )
    return results.withColumn("passed", F.expr("violations = 0"))


def _count_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    violations = (
        f"count_if(({condition}) IS NOT TRUE) AS {rule}"
        for rule, condition in rules.items()
    )
    counts = df.selectExpr("count(*) AS checked", *violations)
    return counts.unpivot("checked", list(rules), "rule", "violations").select(
        "rule", "checked", "violations"
    )


def _aggregate_layers_by_key(
    bronze: DataFrame, indicators: DataFrame, sectors: DataFrame
) -> DataFrame:
    closes = union_batches(
        bronze.select(
            *BAR_KEY,
            "close",
            F.when(is_valid_bar(), "valid").otherwise("invalid").alias("layer"),
        ),
        indicators.selectExpr(*BAR_KEY, "close", "'indicator' AS layer"),
        sectors.selectExpr(*BAR_KEY, "close", "'sector' AS layer"),
    )
    layer_aggs = (
        F.expr(f"{aggregate} FILTER (WHERE layer = '{layer}') AS {layer}_{name}")
        for layer in ("valid", "invalid", "indicator", "sector")
        for name, aggregate in (("rows", "count(*)"), ("close", "max(close)"))
    )
    return closes.groupBy(*BAR_KEY).agg(*layer_aggs)

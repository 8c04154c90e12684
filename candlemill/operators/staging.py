"""The staging layer: typed, validated bars used by all downstream layers."""

from pyspark.sql import DataFrame

from candlemill import schemas
from candlemill.functions.feed import is_valid_bar


def cast_staging(bronze: DataFrame) -> DataFrame:
    """Cast the seven bar columns to their storage types and drop the audit columns."""
    return bronze.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schemas.BARS
        )
    )


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a non-null key, a positive close and a high that isn't below the low."""
    return bars.filter(is_valid_bar())


def stage_prices(bronze: DataFrame) -> DataFrame:
    """Cast bronze bars and keep the valid ones. No other checks apply, so a null or negative open or volume is kept."""
    return filter_valid_bars(cast_staging(bronze))

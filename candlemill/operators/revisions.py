"""Version history of the vendor's revisions to each bar."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.rolling import cumulative_frame, unbounded_frame
from candlemill.operators.joins import find_hot_keys, join_lookup
from candlemill.operators.ranking import with_quantile_slice
from candlemill.schemas import BAR_KEY, NUMERIC_COLUMNS
from candlemill.storage.scratch import materialize, materialize_if_large

_SLICE_KEY = [*BAR_KEY, "slice"]
_VERSION_COLUMNS = ["version", "numbers", "quote_id", "quote_count", "replaced_by"]


def build_quote_revisions(quotes: DataFrame) -> DataFrame:
    """Return one row per bar *version*: a maximal run of quotes, in `quote_id` order, with identical OHLCV values.

    A stock that is polled all day can have too many quotes per bar for one task. These hot keys are versioned in
    slices of `quote_id`, and versions that span a slice boundary are merged afterwards.
    """
    quotes = materialize(
        quotes.selectExpr(*BAR_KEY, "quote_id", *NUMERIC_COLUMNS), "quotes"
    )
    is_hot = find_hot_keys(quotes, BAR_KEY)
    if is_hot is None:
        versions = _detect_versions(quotes, BAR_KEY)
    else:
        # Deduplicate first, so that duplicates don't skew the boundaries or inflate a slice.
        sliced = with_quantile_slice(
            materialize(quotes.filter(is_hot).distinct(), "hot-quotes"), "quote_id"
        )
        hot_versions = _merge_slice_versions(
            materialize(_detect_versions(sliced, _SLICE_KEY), "sliced-versions")
        )
        versions = _detect_versions(quotes.filter(~is_hot), BAR_KEY).unionByName(
            hot_versions.selectExpr(*BAR_KEY, *_VERSION_COLUMNS)
        )
    return versions.selectExpr(
        *BAR_KEY,
        "CAST(version AS int)",
        "numbers.*",
        "quote_id AS first_quote_id",
        "quote_count",
        "replaced_by"
    )


def _detect_versions(quotes: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Return the first quote of each version, partitioned by `partition_cols`. Duplicate quotes count once."""
    window = Window.partitionBy(*partition_cols).orderBy("quote_id")
    boundary_exprs = {
        "position": F.dense_rank().over(window).cast("long"),
        "is_start": ~F.equal_null("numbers", F.lag("numbers").over(window)),
        "is_last": F.isnull(F.lead("quote_id").over(window)),
    }
    boundaries = (
        quotes.withColumn("numbers", F.struct(*NUMERIC_COLUMNS))
        .withColumns(boundary_exprs)
        .filter("is_start OR is_last")
    )
    next_start = F.lead(F.expr("if(is_start, position, NULL)")).over(window)
    version_exprs = {
        "version": F.row_number().over(window),
        "quote_count": F.coalesce(
            next_start, F.max("position").over(unbounded_frame(window)) + 1
        )
        - F.col("position"),
        "replaced_by": F.lead(F.expr("if(is_start, quote_id, NULL)")).over(window),
    }
    return (
        boundaries.withColumns(version_exprs)
        .filter("is_start")
        .selectExpr(*partition_cols, *_VERSION_COLUMNS)
    )


def _merge_slice_versions(versions: DataFrame) -> DataFrame:
    """Merge per-slice versions into per-bar versions, using one summary row per slice."""
    slice_stats = versions.groupBy(*_SLICE_KEY).agg(
        F.expr("max(version) AS versions"),
        F.expr(
            "min_by(struct(numbers, quote_id, quote_count, replaced_by), version) AS head"
        ),
        F.expr("max_by(numbers, version) AS last_numbers"),
    )
    window = Window.partitionBy(*BAR_KEY).orderBy("slice")
    is_continuation = F.equal_null("head.numbers", F.lag("last_numbers").over(window))
    with_last_version = slice_stats.withColumn("goes_on", is_continuation).withColumn(
        "last_version",
        F.sum(F.expr("versions - CAST(goes_on AS int)")).over(cumulative_frame(window)),
    )
    offsets = with_last_version.selectExpr(
        *_SLICE_KEY, "goes_on", "last_version - versions AS shift"
    )

    # Each slice updates the version that was current at its lower boundary with more quotes, a successor, or both.
    version_updates = with_last_version.groupBy(
        *BAR_KEY, F.expr("last_version - versions + CAST(goes_on AS int) AS version")
    ).agg(
        F.expr("sum(if(goes_on, head.quote_count, 0)) AS later_quotes"),
        F.expr("min(if(goes_on, head.replaced_by, head.quote_id)) AS successor"),
    )
    renumbered = (
        join_lookup(versions, materialize_if_large(offsets), _SLICE_KEY)
        .filter("version > 1 OR NOT goes_on")
        .withColumn("version", F.expr("version + shift"))
    )
    return join_lookup(
        renumbered, materialize_if_large(version_updates), [*BAR_KEY, "version"], "left"
    ).withColumns(
        {
            "quote_count": F.expr("quote_count + coalesce(later_quotes, 0)"),
            "replaced_by": F.coalesce("replaced_by", "successor"),
        }
    )

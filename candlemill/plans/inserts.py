"""Write a batch of raw bars to the store, using either strict append or insert-if-absent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.keys import first_bar_per_key, filter_new_bars
from candlemill.operators.normalize import coerce_bars
from candlemill.operators.quality import (
    CONSTRAINTS,
    QUALITY_RULES,
    summarize_batches,
    check_constraints,
)
from candlemill.storage.bronze import BronzeStore
from candlemill.storage.table import StagedWrite


class BatchRejectedError(ValueError):
    """A batch failed validation and nothing was written. `violations` counts the offending bars per failed rule."""

    def __init__(self, violations: dict[str, int]):
        super().__init__(f"batch refused: {violations}")
        self.violations = violations


def find_missing_bars(
    bars: DataFrame, store: BronzeStore, order_by: list[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first bar for each key not yet stored, cast to the store's types. The raw `bars` must be storable."""
    return coerce_bars(
        filter_new_bars(
            first_bar_per_key(bars, order_by, *extra_aggs), store.read_matching(bars)
        )
    )


def with_origin(
    bars: DataFrame, origin: Column | str, id_column: str = "NULL"
) -> DataFrame:
    """Add lineage columns: the load type and the id of the source quote, file or download."""
    return bars.withColumns(
        {"origin": F.lit(origin), "origin_id": F.expr(f"CAST({id_column} AS bigint)")}
    )


def insert_if_absent(
    bars: DataFrame, store: BronzeStore, arrival: str, origin: str = "batch"
) -> StagedWrite:
    """Insert the first bar for each new key, ordered by the numeric column named by `arrival`.

    Existing bars are never updated, so the insert is idempotent. If any bar can't be stored, the batch is rejected.
    """
    if unstorable_count := summarize_batches(bars).select("unstorable_rows").first()[0]:
        raise BatchRejectedError({"unstorable_rows": unstorable_count})
    return store.insert(
        with_origin(find_missing_bars(bars, store, [arrival]), origin, arrival)
    )


def append_strict(
    bars: DataFrame, store: BronzeStore, gate: bool = False, origin: str = "batch"
) -> StagedWrite:
    """Append all bars, or reject the batch if any violates a store constraint or, when `gate` is set, a quality rule."""
    counts = check_constraints(bars, store.read_matching(bars)).first()
    rules = (*QUALITY_RULES, *CONSTRAINTS) if gate else CONSTRAINTS
    if violations := {rule: counts[rule] for rule in rules if counts[rule]}:
        raise BatchRejectedError(violations)
    return store.insert(with_origin(coerce_bars(bars), origin))

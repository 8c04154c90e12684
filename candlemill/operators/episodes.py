"""Gaps-and-islands detection of episodes: runs of consecutive bars with the same value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.rolling import (
    bar_number,
    stock_window,
    lag_bars,
    unbounded_frame,
)


def find_episodes(df: DataFrame, **signals: str) -> DataFrame:
    """Return the first row of each run of equal values. `signals` maps each `indicator` name to the column to scan.

    Adds the run's `signal`, `bar_count`, `end_date`, `end_close` and `next_signal`. A run ends just before the next
    one starts, so after one pass over all rows only the start rows are processed.
    """
    full_window = unbounded_frame(stock_window())
    windowed = df.withColumns(
        {
            "bar_no": bar_number(),
            "prev_date": lag_bars("date"),
            "prev_close": lag_bars("close"),
            "last_no": F.count("*").over(full_window),
            "last_date": F.last("date").over(full_window),
            "last_close": F.last("close").over(full_window),
            **{f"prev_{column}": lag_bars(column) for column in signals.values()},
        }
    )
    change_structs = ", ".join(
        f"struct('{name}' AS indicator, {column} AS signal, NOT {column} <=> prev_{column} AS has_changed)"
        for name, column in signals.items()
    )
    run_starts = windowed.selectExpr("*", f"inline(array({change_structs}))").filter(
        "has_changed"
    )
    run_window = Window.partitionBy("symbol", "indicator").orderBy("date")
    return run_starts.withColumns(
        {
            "bar_count": F.coalesce(
                F.lead("bar_no").over(run_window), F.expr("last_no + 1")
            )
            - F.col("bar_no"),
            "end_date": F.coalesce(F.lead("prev_date").over(run_window), "last_date"),
            "end_close": F.coalesce(
                F.lead("prev_close").over(run_window), "last_close"
            ),
            "next_signal": F.lead("signal").over(run_window),
        }
    )

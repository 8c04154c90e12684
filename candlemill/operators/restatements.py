"""Restatements of stored prices and returns for later splits, dividends and late-arriving bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.exact import percent_change, rescale_price, to_ticks
from candlemill.functions.rolling import (
    stock_window_desc,
    lag_bars,
    cumulative_frame,
    unbounded_frame,
)
from candlemill.operators.changes import INSERTED
from candlemill.operators.joins import join_by_stock
from candlemill.operators.normalize import normalize_quotes
from candlemill.schemas import BAR_KEY, NUMERIC_COLUMNS, PRICE_COLUMNS, RETURN

KEPT = "kept"

# The date through which the vendor had adjusted a stored bar for splits and dividends.
_ADJUSTED_THROUGH = "greatest(date, CAST(loaded_at AS date))"


def _get_reported_actions(quotes: DataFrame, amount_col: str) -> DataFrame:
    """Return the latest positive, finite split or dividend `amount` reported for each symbol and date."""
    reported = normalize_quotes(
        quotes.filter(
            f"{amount_col} > 0 AND {amount_col} < double('inf') AND date IS NOT NULL"
        )
    )
    return reported.groupBy(*BAR_KEY).agg(
        F.expr(f"max_by({amount_col}, quote_id) AS amount"),
        F.expr("min(run_date) AS first_reported"),
    )


def extract_corporate_actions(quotes: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each split and dividend with `stale_bars`, the count of previously loaded bars not adjusted for it.

    Actions and bars are unioned into one timeline per stock to avoid a many-to-many join.
    """
    splits = _get_reported_actions(quotes, "stock_splits").withColumn(
        "action", F.lit("split")
    )
    dividends = _get_reported_actions(quotes, "dividends").withColumn(
        "action", F.lit("dividend")
    )
    bar_counts = bronze.groupBy("symbol", F.expr(f"{_ADJUSTED_THROUGH} AS date")).agg(
        F.expr("count(*) AS bars")
    )
    timeline = splits.unionByName(dividends).unionByName(
        bar_counts, allowMissingColumns=True
    )
    prior_days_window = "PARTITION BY symbol ORDER BY unix_date(date) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_stale_counts = timeline.withColumn(
        "stale_bars", F.expr(f"coalesce(sum(bars) OVER ({prior_days_window}), 0)")
    )
    return with_stale_counts.filter("action IS NOT NULL").selectExpr(
        *BAR_KEY, "action", "amount", "first_reported", "stale_bars"
    )


def _with_pending_actions(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the count of `actions` not yet applied to each bar (`pending`) and their amounts' product (`factor`)."""
    actions_by_symbol = actions.groupBy("symbol").agg(
        F.expr("sort_array(collect_list(struct(date, amount))) AS actions")
    )
    amounts_sql = f"coalesce(filter(actions, action -> action.date > {_ADJUSTED_THROUGH}).amount, array())"
    return bars.join(actions_by_symbol, "symbol", "left").selectExpr(
        *bars.columns,
        f"CAST(size({amounts_sql}) AS bigint) AS pending",
        f"aggregate({amounts_sql}, 1D, (product, amount) -> product * amount) AS factor",
    )


def _with_adjusted_return(bars: DataFrame) -> DataFrame:
    return_pct = F.expr("try_divide(100 * (adj_close - prev_close), prev_close)")
    return bars.withColumn("prev_close", lag_bars("adj_close")).withColumn(
        "adj_return_pct", return_pct
    )


def adjust_for_splits(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Adjust stored bars for splits the vendor had not yet applied. `bars` must be valid and include `loaded_at`.

    The vendor adjusts prices at delivery and stored bars are never updated, so a later split causes a false price jump.
    """
    with_factors = _with_pending_actions(
        bars, _get_reported_actions(quotes, "stock_splits")
    )
    adjusted = _with_adjusted_return(
        with_factors.withColumn(
            "adj_close", F.expr("try_divide(double(close), factor)")
        )
    )
    return adjusted.selectExpr(
        *BAR_KEY,
        "factor",
        "adj_close",
        "volume * factor AS adj_volume",
        "adj_return_pct",
    )


def with_split_adjusted_returns(df: DataFrame, split_adjusted: DataFrame) -> DataFrame:
    """Replace `daily_return_pct` with the return from `adjust_for_splits` wherever the split factor changes."""
    factor_changes = split_adjusted.withColumn(
        "prev_factor", lag_bars("factor")
    ).filter("factor != prev_factor")
    adjusted_returns = factor_changes.select(
        *BAR_KEY, F.col("adj_return_pct").try_cast(RETURN).alias("true_return")
    )
    joined = df.join(adjusted_returns, BAR_KEY, "left")
    return joined.withColumn(
        "daily_return_pct", F.coalesce("true_return", "daily_return_pct")
    ).drop("true_return")


def adjust_for_dividends(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Adjust stored bars for dividends paid since they were loaded, as a fresh download would.

    `bars` must be valid and include `loaded_at`. A dividend scales all earlier prices by 1 - dividend / close, using
    that date's latest quote with 0 < dividend < close. No split adjustment or rounding is applied.
    """
    dividend_quotes = quotes.filter(
        "dividends > 0 AND dividends < close AND close < double('inf')"
    )
    ratios = dividend_quotes.withColumn(
        "ratio", F.expr("1 - try_divide(dividends, close)")
    )
    with_factors = _with_pending_actions(bars, _get_reported_actions(ratios, "ratio"))
    price_exprs = {
        f"adj_{name}": F.col(name) * F.col("factor") for name in PRICE_COLUMNS
    }
    adjusted = _with_adjusted_return(with_factors.withColumns(price_exprs))
    return adjusted.selectExpr(
        *BAR_KEY, "pending AS dividend_count", "factor", *price_exprs, "adj_return_pct"
    )


def repair_bars(stored_bars: DataFrame, incoming_bars: DataFrame) -> DataFrame:
    """Upsert `incoming_bars` into `stored_bars` and label each row's `action`. Other columns of both are preserved.

    An anchor is a key with a positive close in both inputs; the ratio of the closes is the vendor's adjustment factor
    at that date. Stored bars with no incoming match have their prices scaled by the stock's next anchor ratio, if any.
    """
    ohlcv = F.struct(*NUMERIC_COLUMNS)
    old, new = (
        bars.withColumn(name, ohlcv).drop(*NUMERIC_COLUMNS)
        for bars, name in ((stored_bars, "old"), (incoming_bars, "new"))
    )
    closes = F.struct(
        to_ticks("new.close").alias("new"), to_ticks("old.close").alias("old")
    )
    anchor = F.last(
        F.when(F.expr("new.close > 0 AND old.close > 0"), closes), ignorenulls=True
    )
    with_anchors = join_by_stock(old, new, "full").withColumn(
        "anchor", anchor.over(cumulative_frame(stock_window_desc()))
    )

    price_exprs = (
        rescale_price(f"old.{name}", "anchor.new", "anchor.old").alias(name)
        for name in PRICE_COLUMNS
    )
    rescaled = F.when(
        F.isnotnull("anchor"),
        F.struct(*price_exprs, F.col("old.volume").alias("volume")),
    )
    action = (
        F.when(F.isnull("old"), INSERTED)
        .when(F.expr("repaired <=> old"), KEPT)
        .otherwise(F.expr("if(new IS NULL, 'rescaled', 'replaced')"))
    )
    repaired = with_anchors.withColumn(
        "repaired", F.coalesce("new", rescaled, "old")
    ).withColumn("action", action)
    return repaired.select("*", "repaired.*").drop("old", "new", "anchor", "repaired")


def compute_point_in_time_returns(bars: DataFrame) -> DataFrame:
    """Compute each stored bar's first-published and final return. `bars` must be valid and include `loaded_at`.

    A bar is *late* if a bar with a later date was loaded before it. If a bar's predecessor had not been loaded yet,
    the last available bar directly precedes a late bar. Only those few candidates are collected and searched, rather
    than the stock's full history.
    """
    window = stock_window_desc()
    # Wrap the load timestamp in a struct so that null compares as the earliest value.
    with_load_time = bars.withColumn("ticks", to_ticks("close")).selectExpr(
        *BAR_KEY, "ticks", "struct(loaded_at) AS loaded"
    )
    with_prev = with_load_time.withColumns(
        {
            "prev": F.lead(F.struct("date", "ticks", "loaded")).over(window),
            "first_loaded": F.min("loaded").over(cumulative_frame(window)),
        }
    )
    late_bar_predecessor = F.expr(
        "if(loaded > first_loaded AND loaded > prev.loaded, prev, NULL)"
    )
    last_available_sql = "array_max(filter(before_late, bar -> bar.date < date AND bar.loaded <= loaded))"
    returns = (
        with_prev.withColumn(
            "before_late",
            F.collect_list(late_bar_predecessor).over(unbounded_frame(window)),
        )
        .withColumn(
            "known", F.expr(f"if(prev.loaded <= loaded, prev, {last_available_sql})")
        )
        .select(
            *BAR_KEY,
            F.expr("known.date AS known_prev_date"),
            percent_change("known.ticks", "ticks").alias("first_return_pct"),
            percent_change("prev.ticks", "ticks").alias("final_return_pct"),
        )
    )
    return returns.withColumn(
        "restated", F.expr("NOT first_return_pct <=> final_return_pct")
    )

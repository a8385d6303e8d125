"""Point-in-time forecasts and trading strategy backtests.

Both first reduce each ticker to a bounded number of rows per day. This limits skew: the rows a ticker adds to a
task are bounded by its date range, regardless of how many bars it has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    exp,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    log,
    max_by,
    row_number,
    size,
    struct,
    when,
)

from barwright.functions.indicators import trend
from barwright.functions.values import utc_day
from barwright.models.scoring import MODEL_KINDS, PREDICTIONS, ModelSet
from barwright.operators.bars import filter_keyed_bars, get_last_row_per_group
from barwright.operators.features import SLOW_WINDOW, compute_latest_features
from barwright.operators.revisions import from_feed, from_history
from barwright.operators.sizing import compute_task_count
from barwright.schema import BAR_KEY
from barwright.sources.scratch import materialize

# Number of sorts in a task that hold its tickers' daily snapshots at the same time.
SORTS_PER_VIEW = 3


def forecasts_as_known(
    bars: DataFrame, updates: DataFrame, models: ModelSet
) -> DataFrame:
    """Return the latest known bar and both forecasts for each ticker and UTC day (``as_of``) with an update.

    Only ``actual_close``, the next date's close after all updates are applied, uses data from after ``as_of``.
    """
    versions = materialize(_daily_bar_versions(updates))
    superseded = versions.groupBy(*BAR_KEY).agg(
        F.min("known_from").alias("known_until")
    )
    history = _get_lookback_bars(filter_keyed_bars(from_history(bars))).join(
        superseded, list(BAR_KEY), "left"
    )
    as_of_dates = versions.select("name", col("known_from").alias("as_of")).distinct()

    as_of = col("as_of")
    is_inactive = (as_of < col("known_from")) | (as_of >= col("known_until"))
    # The join duplicates each bar per as-of date. Co-partition by ticker so the duplicates are never shuffled.
    num_tasks = compute_task_count(
        bars.sparkSession, SORTS_PER_VIEW * _estimate_snapshot_rows(versions)
    )
    candidates = history.unionByName(versions, allowMissingColumns=True).repartition(
        num_tasks, "name"
    )
    snapshots = candidates.join(
        as_of_dates.repartition(num_tasks, "name"), "name"
    ).where(~is_inactive.eqNullSafe(True))
    latest = models.score_all(
        compute_latest_features(snapshots, "source_id", within=["as_of"])
    )
    forecasts = latest.select(
        "name", "as_of", "date", "close", "sma_20", "sma_50", "rsi_14", *PREDICTIONS
    )

    # All historical dates are in every snapshot, so a later date can only come from an update.
    final_versions = versions.where(isnull("known_until")).groupBy("name")
    closes = final_versions.agg(collect_list(struct("date", "close")).alias("closes"))
    next_bar = array_min(F.filter("closes", lambda bar: bar.date > col("date")))
    return (
        forecasts.join(closes, "name")
        .withColumn("actual_close", next_bar.close)
        .drop("closes")
    )


def backtest_strategies(features_df: DataFrame, models: ModelSet) -> DataFrame:
    """Backtest each strategy per ticker on close-to-close returns, using each day's last positive close.

    ``linear`` and ``boosted`` are long when that model predicts a rise, ``trend`` is long when the fast moving
    average is above the slow one, and ``always`` is buy-and-hold. Transaction costs and stock splits are ignored.
    """
    daily_bars = models.score_all(
        get_last_row_per_group(features_df.where(col("close") > 0), BAR_KEY, ["bar_id"])
    )
    by_date = Window.partitionBy("name").orderBy("date")
    returns = daily_bars.withColumn(
        "ratio", lead("close").over(by_date) / col("close")
    ).where(isnotnull("ratio"))
    signals = {
        kind: trend(prediction, "close")
        for kind, prediction in zip(MODEL_KINDS, PREDICTIONS)
    }
    signals |= {"trend": trend(), "always": lit("up")}
    positions = (
        _strategy_position(strategy, signal) for strategy, signal in signals.items()
    )
    returns = returns.select("name", "date", "ratio", inline(array(*positions)))

    is_held = col("held")
    log_wealth = col("log_wealth")
    strategy_window = Window.partitionBy("name", "strategy").orderBy("date")
    cumulative_window = strategy_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        returns.withColumn(
            "buys", is_held & ~lag(is_held, 1, False).over(strategy_window)
        )
        .withColumn(
            "log_wealth",
            F.sum(when(is_held, log("ratio")).otherwise(0.0)).over(cumulative_window),
        )
        .withColumn(
            "log_fall",
            log_wealth - greatest(F.max(log_wealth).over(cumulative_window), lit(0.0)),
        )
        .groupBy("name", "strategy")
        .agg(
            count("*").alias("step_count"),
            count_if(is_held).alias("held_steps"),
            count_if(is_held & (col("ratio") > 1)).alias("wins"),
            count_if("buys").alias("trades"),
            exp(max_by(log_wealth, "date")).alias("growth"),
            ((1 - exp(F.min("log_fall"))) * 100).alias("max_drawdown"),
        )
    )


def _strategy_position(strategy: str, signal: Column) -> Column:
    return struct(
        lit(strategy).alias("strategy"), signal.eqNullSafe("up").alias("held")
    )


def _daily_bar_versions(updates: DataFrame) -> DataFrame:
    """Return the last version of each bar sent on each UTC day, valid over ``[known_from, known_until)``."""
    feed_bars = filter_keyed_bars(from_feed(updates)).withColumn(
        "known_from", utc_day("sent_at")
    )
    versions = get_last_row_per_group(
        feed_bars, [*BAR_KEY, "known_from"], ["sent_at", "source_id"]
    )
    version_window = Window.partitionBy(*BAR_KEY).orderBy("known_from")
    return versions.withColumn("known_until", lead("known_from").over(version_window))


def _estimate_snapshot_rows(versions: DataFrame) -> int:
    """Estimate the total row count across all tickers' daily snapshots."""
    rows_per_ticker = size(collect_set("known_from")) * (SLOW_WINDOW + count("*"))
    return (
        versions.groupBy("name")
        .agg(rows_per_ticker.alias("rows"))
        .agg(F.sum("rows"))
        .first()[0]
        or 0
    )


def _get_lookback_bars(history: DataFrame) -> DataFrame:
    """Return the historical bars that can fall within a ticker's latest lookback window.

    Older dates are safe to drop because an update can replace a date's rows but never removes the date.
    """
    rank_in_day = row_number().over(
        Window.partitionBy(*BAR_KEY).orderBy(desc("source_id"))
    )
    date_rank = dense_rank().over(Window.partitionBy("name").orderBy(desc("date")))
    for rank in (rank_in_day, date_rank):
        history = (
            history.withColumn("place", rank)
            .where(col("place") <= SLOW_WINDOW)
            .drop("place")
        )
    return history

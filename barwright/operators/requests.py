"""Batch processing of dashboard requests.

Requests are never joined to individual bars. Bars are pre-aggregated into daily and monthly rollups per
ticker, and requests are deduplicated into selections (a ticker and a date range). Each selection combines
daily rollups for its first and last months with monthly rollups for the months in between.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    date_from_unix_date,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from barwright.functions.values import all_not_null
from barwright.models.scoring import MODEL_KINDS, ModelSet
from barwright.operators.accuracy import (
    SUMMARY_COLUMNS,
    add_predicted_changes,
    add_residuals,
)
from barwright.operators.joins import lookup_join
from barwright.operators.search import search_key, summarise_matches
from barwright.operators.sizing import can_broadcast
from barwright.schema import FEATURES
from barwright.sources.scratch import materialize

SELECTION_COLUMNS = ("name", "start_date", "end_date")

# Sentinel bucket key for monthly rollups. Daily rollups use the first of their month, so the keys cannot collide.
_WHOLE_MONTHS = datetime.date(1970, 1, 2)

# Bounds of a range that selects all dates, in days since the Unix epoch.
_UNBOUNDED_DATE_RANGE = {"start_date": -2_000_000_000, "end_date": 2_000_000_000}


def resolve_requests(
    requests: DataFrame, tickers_df: DataFrame, default_ticker: str
) -> DataFrame:
    """Resolve each request to its ticker match count, the ``name`` to display and its date range.

    The name is the requested ticker if it matches the search, otherwise the default ticker if that matches,
    otherwise the first match. A range with either bound missing selects all dates.
    """
    keyed_df = requests.withColumn("search_key", search_key())
    matches_df = summarise_matches(
        keyed_df.select("search_key").distinct(), tickers_df, default_ticker
    )
    known_tickers_df = tickers_df.select(
        col("name").alias("ticker"), lit(True).alias("is_known")
    )
    joined_df = lookup_join(keyed_df, matches_df, ["search_key"], "request_id", "left")
    is_match = col("is_known") & col("ticker").contains(col("search_key"))
    has_range = all_not_null(_UNBOUNDED_DATE_RANGE)
    return lookup_join(
        joined_df, known_tickers_df, ["ticker"], "request_id", "left"
    ).select(
        "request_id",
        zeroifnull("match_count").alias("match_count"),
        when(is_match, col("ticker")).otherwise(col("fallback")).alias("name"),
        *(
            when(has_range, col(bound))
            .otherwise(date_from_unix_date(lit(epoch_day)))
            .alias(bound)
            for bound, epoch_day in _UNBOUNDED_DATE_RANGE.items()
        ),
    )


def filter_requested_bars(bars: DataFrame, resolved_df: DataFrame) -> DataFrame:
    """Return the full history of every ticker in the resolved requests."""
    return lookup_join(
        bars,
        materialize(resolved_df.select("name").distinct()),
        ["name"],
        "bar_id",
        "left_semi",
    )


def compute_headline_metrics(
    resolved_df: DataFrame, features: DataFrame, models: ModelSet
) -> DataFrame:
    """Return each request's ``status``, scorable bar count and metrics for its latest scorable bar."""
    metrics = ("daily_return", *FEATURES)
    latest = max_by(struct(*metrics), struct("date", "bar_id"))
    partial_aggs = [
        count("*").alias("bars"),
        F.max("date").alias("date"),
        *(latest[name].alias(name) for name in metrics),
    ]
    final_aggs = [
        F.sum("bars").alias("bars"),
        *(max_by(name, "date").alias(name) for name in ("date", *metrics)),
    ]
    metrics_df = add_predicted_changes(
        models.score(
            _aggregate_date_ranges(
                models.scorable(features), resolved_df, partial_aggs, final_aggs
            )
        )
    )
    status = (
        when(isnull("name"), "no_match").when(isnull("bars"), "no_data").otherwise("ok")
    )
    return lookup_join(
        resolved_df, metrics_df, SELECTION_COLUMNS, "request_id", "left"
    ).select(
        "request_id",
        status.alias("status"),
        "match_count",
        "name",
        zeroifnull("bars").alias("bars"),
        *SUMMARY_COLUMNS,
    )


def compute_selection_errors(
    resolved_df: DataFrame, features: DataFrame, models: ModelSet
) -> DataFrame:
    """Compute each model's bias and RMSE on each request's labelled bars. Omits requests with no scorable bars."""
    error_terms = {"row_count": isnotnull("next_close").cast("bigint")}
    metrics = []
    for kind in MODEL_KINDS:
        residual = col(f"{kind}_residual")
        error_terms |= {f"{kind}_sum": residual, f"{kind}_squares": residual * residual}
        metrics += [
            try_divide(f"{kind}_sum", "row_count").alias(f"{kind}_bias"),
            sqrt(try_divide(f"{kind}_squares", "row_count")).alias(f"{kind}_rmse"),
        ]
    sums = [F.sum(name).alias(name) for name in error_terms]
    totals_df = _aggregate_date_ranges(
        add_residuals(models.score(features)).withColumns(error_terms),
        resolved_df,
        sums,
        sums,
    )
    return lookup_join(resolved_df, totals_df, SELECTION_COLUMNS, "request_id").select(
        "request_id", "name", "row_count", *metrics
    )


def _aggregate_date_ranges(
    bars: DataFrame,
    resolved_df: DataFrame,
    partial_aggs: Sequence[Column],
    final_aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate bars over each distinct, non-empty selection.

    ``partial_aggs`` computes the daily and monthly rollups, and ``final_aggs`` merges them. Nothing is
    subtracted, so an outlier outside a range cannot affect the precision of that range's sums.
    """
    month = trunc("date", "month")
    monthly_bucket = lit(_WHOLE_MONTHS)
    daily_key = struct(month.alias("shelf"), col("date").alias("begins"))
    monthly_key = struct(monthly_bucket.alias("shelf"), month.alias("begins"))
    bucketed_df = bars.select("*", inline(array(daily_key, monthly_key)))

    period_start = col("begins")
    start_month = trunc("start_date", "month")
    end_month = trunc("end_date", "month")
    buckets = explode(array_distinct(array(start_month, end_month, monthly_bucket)))
    in_range = when(
        col("shelf") == monthly_bucket,
        (start_month < period_start) & (period_start < end_month),
    ).otherwise(period_start.between(col("start_date"), col("end_date")))
    selections_df = (
        resolved_df.select(*SELECTION_COLUMNS).distinct().withColumn("shelf", buckets)
    )
    required_buckets_df = materialize(selections_df.select("name", "shelf").distinct())
    if can_broadcast(required_buckets_df):
        # Daily rollups are only needed for months in which a range starts or ends.
        bucketed_df = bucketed_df.join(
            required_buckets_df, ["name", "shelf"], "left_semi"
        )
    rollups_df = bucketed_df.groupBy("name", "shelf", "begins").agg(*partial_aggs)
    joined_df = lookup_join(
        selections_df,
        rollups_df,
        ["name", "shelf"],
        spread_by=struct("start_date", "end_date"),
    )
    return joined_df.where(in_range).groupBy(*SELECTION_COLUMNS).agg(*final_aggs)

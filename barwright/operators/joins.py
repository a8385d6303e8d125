"""Joins that handle data skew by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode_outer,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from barwright.functions.values import complex_literal
from barwright.operators.sizing import can_broadcast, draw_planning_sample

PARTITIONS_PER_TASK = 4
SAMPLES_PER_PARTITION = 32

_SALT = "_salt"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, whose keys are not.

    Rows with a hot key are salted by a hash of ``spread_by``, and only that key's lookup rows are
    replicated. Nothing is broadcast unless Spark estimates it to be small enough. The join keys must have
    the same types on both sides, and ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup join cannot be of type {how!r}")
    join_keys = list(join_keys)
    hot_keys = {} if can_broadcast(lookup_df) else _find_hot_keys(df, join_keys)
    if not hot_keys:
        return df.join(lookup_df, join_keys, how)
    num_buckets = _salt_bucket_count(join_keys, hot_keys)
    salted_df = df.withColumn(_SALT, pmod(F.hash(spread_by), num_buckets))
    replicated_df = lookup_df.withColumn(
        _SALT, explode_outer(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, _SALT], how).drop(_SALT)


def _find_hot_keys(df: DataFrame, join_keys: list[str]) -> dict[int, int]:
    """Map key hash to partition count for each key estimated to fill at least two partitions."""
    sample_df, num_partitions = draw_planning_sample(
        df.select(*join_keys), SAMPLES_PER_PARTITION, PARTITIONS_PER_TASK
    )
    counts_df = sample_df.groupBy(xxhash64(*join_keys)).count()
    hot_df = (
        counts_df.where(col("count") >= 2 * SAMPLES_PER_PARTITION)
        .orderBy(desc("count"))
        .limit(num_partitions)
    )
    return {
        key_hash: count // SAMPLES_PER_PARTITION for key_hash, count in hot_df.collect()
    }


def _salt_bucket_count(join_keys: list[str], hot_keys: dict[int, int]) -> Column:
    key_hash = xxhash64(*join_keys)
    return when(
        key_hash.isin(list(hot_keys)),
        complex_literal(hot_keys, "map<string, int>")[key_hash.cast("string")],
    ).otherwise(1)

"""Skew-resistant joins, rankings and medians."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from hubbub.functions.columns import ColumnOrName, column
from hubbub.session import get_shuffle_partitions
from hubbub.sources.scratch import materialize

_SALTS = 64
_LARGEST_UNSALTED_K = 100
_ROWS_PER_TASK = 50_000


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per join key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from
    a shuffle and no downstream step relies on their partitioning. Adding a hash of the keys to the join
    ensures both, even when ``table`` was just grouped by those keys or the result is about to be.
    """
    if any(rows.schema[key].dataType != table.schema[key].dataType for key in keys):
        raise TypeError(
            f"the keys {list(keys)} must have the same types on both sides, or they hash differently"
        )
    key_hash = xxhash64(*keys)
    hashed = rows.withColumn("_route", key_hash)
    return hashed.join(
        table.withColumn("_route", key_hash), ["_route", *keys], how
    ).drop("_route")


def repartition_for_explode(rows: DataFrame) -> DataFrame:
    """Repartition a small input with high fan-out, which Spark would otherwise process in a single task."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession))


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate the partition count that keeps task size bounded in a high fan-out step.

    AQE sizes tasks by input bytes and cannot account for fan-out.
    This triggers a count, so ``rows`` should be little more than a scan.
    """
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / _ROWS_PER_TASK),
    )


def top_k(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``rank``.

    Spark limits each group to ``k`` rows per task before the shuffle. For a large ``k`` the remaining
    rows can still overload one task, so they are first limited again within salted groups. All rows in
    a task share one salt; otherwise the task would keep ``k`` rows per salt.
    """
    if k > _LARGEST_UNSALTED_K:
        salted = rows.withColumn("_salt", spark_partition_id() % _SALTS)
        rows = _filter_by_rank(salted, [*keys, "_salt"], order_by, k).drop(
            "_salt", "rank"
        )
    return _filter_by_rank(rows, keys, order_by, k)


def with_range_slices(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition the rows into evenly sized slices and add the partition id as ``slice``.

    A small group fits in one slice, while a hot key spans many consecutive slices. Order-dependent work
    can then run per group and slice, and be combined using one summary row from each.
    """
    partitioned = rows.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn("slice", spark_partition_id()))


def rank_all(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    total_of: str,
) -> DataFrame:
    """Add each row's ``rank`` within its group and the group ``total`` of ``total_of``, using range slices."""
    sliced = with_range_slices(rows, keys, order_by)
    slice_keys = [*keys, "slice"]
    group_window = Window.partitionBy(*keys)
    slice_stats = sliced.groupBy(*slice_keys).agg(
        count("*").alias("rows"), F.sum(total_of).alias("subtotal")
    )
    offsets = slice_stats.select(
        *slice_keys,
        (F.sum("rows").over(group_window.orderBy("slice")) - col("rows")).alias(
            "_before"
        ),
        F.sum("subtotal").over(group_window).alias("total"),
    )
    locally_ranked = sliced.withColumn(
        "rank", row_number().over(Window.partitionBy(*slice_keys).orderBy(*order_by))
    )
    group_rank = (col("rank") + col("_before")).cast("int")
    return (
        locally_ranked.join(offsets, slice_keys)
        .withColumn("rank", group_rank)
        .drop("slice", "_before")
    )


def mark_median_values(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add ``middle`` to a histogram: the value if it is one of its group's two middle values, otherwise null.

    The histogram has one row per group and distinct value, with its ``count``. Averaging
    ``middle`` over a group gives the exact median while sorting only the distinct values.
    """
    window = Window.partitionBy(*keys).orderBy(value)
    total = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    running_total = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    spans_midpoint = (running_total * 2 >= total) & (
        (running_total - col("count")) * 2 <= total
    )
    return histogram.withColumn("middle", when(spans_midpoint, col(value)))


def leader(value: ColumnOrName, weight: Column) -> Column:
    """Aggregate to the value with the highest weight, ignoring nulls in either and breaking ties by lowest value."""
    sort_key = struct((-weight).alias("weight"), column(value).alias("value"))
    return F.min(when(isnotnull(value) & weight.isNotNull(), sort_key))["value"]


def _filter_by_rank(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)

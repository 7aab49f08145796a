"""Incremental loading: select the incoming rows to insert so that ids stay unique in the target table."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    isnull,
    lit,
    lower,
    min_by,
    octet_length,
    struct,
    when,
)

from hubbub.functions.times import month_start
from hubbub.operators.cleaning import ColumnLengthLimits, with_validation_errors
from hubbub.operators.skew import lookup, rank_all, top_k
from hubbub.sources.scratch import materialize

STATUSES = ("inserted", "skipped", "failed")

# Maximum number of comments the site lists per author.
HISTORY_LENGTH = 1000

MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_HASHED_ROW = 64
_MAX_ID_RANGES = 32


def find_existing_ids(
    batch: DataFrame, target: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return the ``id`` of each target row whose id also appears in the batch."""
    return find_existing_rows(batch, target.select("id"), max_broadcast_bytes)


def find_existing_rows(
    batch: DataFrame, target: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return the target rows whose id appears in the batch. The batch must have a ``created_utc`` column.

    A batch is usually much smaller than the target. Ids are sequential, so the batch's monthly min and
    max ids form narrow ranges that let Parquet predicate pushdown skip most of the table. If the
    batch's ids fit within ``max_broadcast_bytes``, they are broadcast to avoid shuffling the remaining rows.
    """
    keyed_rows = batch.filter(col("id").isNotNull())
    monthly_stats = (
        keyed_rows.groupBy(month_start("created_utc"))
        .agg(
            F.min("id").alias("least"),
            F.max("id").alias("greatest"),
            F.sum(octet_length("id") + _BYTES_PER_HASHED_ROW).alias("size"),
        )
        .collect()
    )
    id_ranges = sorted((row.least, row.greatest) for row in monthly_stats)
    if len(id_ranges) > _MAX_ID_RANGES:
        id_ranges = [(id_ranges[0][0], max(max_id for _, max_id in id_ranges))]
    in_ranges = reduce(
        operator.or_, (col("id").between(*bounds) for bounds in id_ranges), lit(False)
    )
    can_broadcast = sum(row.size for row in monthly_stats) <= max_broadcast_bytes
    batch_ids = (
        broadcast(keyed_rows.select("id"))
        if can_broadcast
        else keyed_rows.select("id").distinct()
    )
    return lookup(target.filter(in_ranges), batch_ids, ["id"], "left_semi")


def filter_new_rows(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Return the batch rows whose id is not already in the target."""
    return lookup(
        batch, find_existing_ids(batch, target).distinct(), ["id"], "left_anti"
    ).select(*batch.columns)


def deduplicate_by_id(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Keep the first row for each non-null id, ordered by ``order_cols``."""
    first_row = min_by(struct(*df.columns), struct(*order_cols))
    return (
        df.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(first_row.alias("first"))
        .select("first.*")
    )


def with_load_status(
    batch: DataFrame,
    target: DataFrame,
    order_cols: Sequence[str],
    limits: ColumnLengthLimits,
) -> DataFrame:
    """Add validation errors and the ``status`` each row would get in a sequential load.

    Load order is defined by ``order_cols``, which must uniquely identify each row. A row is ``skipped`` if
    its id is in the target or was inserted earlier, otherwise ``failed`` if invalid, otherwise ``inserted``.
    This only requires the sort key of each id's first valid row, which avoids a per-id sort.
    """
    validated = with_validation_errors(batch, limits)
    sort_key = struct(*order_cols)
    candidates = validated.filter(col("reason").isNull()).select(
        "id", sort_key.alias("_winner")
    )
    existing_ids = find_existing_ids(batch, target).withColumn("_known", lit(True))
    id_summary = (
        candidates.unionByName(existing_ids, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.min("_winner").alias("_winner"), F.max("_known").alias("_known"))
    )
    status = (
        when(col("_known") | (sort_key > col("_winner")), "skipped")
        .when(col("reason").isNotNull(), "failed")
        .otherwise("inserted")
    )
    return lookup(validated, id_summary, ["id"], "left").select(
        *validated.columns, status.alias("status")
    )


def filter_by_status(classified: DataFrame, status: str) -> DataFrame:
    """Return the rows with the given load status, dropping the ``status`` column."""
    return classified.filter(col("status") == status).drop("status")


def summarize_load(
    classified: DataFrame, keys: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Count ``inserted``, ``skipped`` and ``failed`` rows per key, and compute any ``extra_aggs``."""
    counts = (count_if(col("status") == status).alias(status) for status in STATUSES)
    return classified.groupBy(*keys).agg(*counts, *extra_aggs)


def get_recent_history(listings: DataFrame, limit: int = HISTORY_LENGTH) -> DataFrame:
    """Return each author's latest ``limit`` comments from cleaned listings, keeping the first listed version.

    Comment bodies are shuffled once, for deduplication. Only the timestamps and ids of authors over the
    limit are ranked, which gives each of them a cutoff: the oldest comment to retain.
    """
    comments = materialize(
        deduplicate_by_id(listings, ["listing_id"]).withColumn(
            "_author", lower("author")
        )
    )
    authors_over_limit = (
        comments.groupBy("_author").count().filter(col("count") > limit)
    )
    projected = lookup(
        comments.select("_author", "created_utc", "id"),
        authors_over_limit,
        ["_author"],
        "left_semi",
    )
    ranked = top_k(
        projected, ["_author"], [desc_nulls_last("created_utc"), desc("id")], limit
    )
    sort_key = struct("created_utc", "id")
    cutoffs = materialize(
        ranked.filter(col("rank") == limit).select("_author", sort_key.alias("_cutoff"))
    )
    within_limit = isnull("_cutoff") | (sort_key >= col("_cutoff"))
    return (
        lookup(comments, cutoffs, ["_author"], "left")
        .filter(within_limit)
        .drop("_author", "_cutoff")
    )


def get_latest_ids(df: DataFrame, count: int, per_community: bool = False) -> DataFrame:
    """Return the ``rank``, ``id`` and timestamp of the latest ``count`` rows. Null timestamps rank first."""
    order_cols = [desc_nulls_first("created_utc"), desc("id")]
    if per_community:
        projected = df.select(
            lower("subreddit").alias("subreddit"), "id", "created_utc"
        )
        return top_k(projected, ["subreddit"], order_cols, count).select(
            "subreddit", "rank", "id", "created_utc"
        )
    ranked = rank_all(
        df.select("id", "created_utc", lit(0).alias("all")),
        ["all"],
        order_cols,
        total_of="all",
    )
    return ranked.filter(col("rank") <= count).select("rank", "id", "created_utc")

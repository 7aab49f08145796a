"""Backfill the comment table from landed thread documents in resumable batches."""

import json
import logging
import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from hubbub.functions.text import normalize_names
from hubbub.functions.times import TimeRange, from_epoch
from hubbub.jobs.comment_loader import CommentLoader
from hubbub.operators.cleaning import normalize_comments
from hubbub.operators.loading import STATUSES
from hubbub.operators.threads import (
    ThreadPredicate,
    flatten_threads,
    filter_malformed_documents,
    walk_threads,
)
from hubbub.sources import files, schemas
from hubbub.sources.landed import read_landed
from hubbub.sources.quarantine import set_aside
from hubbub.sources.scratch import materialize, shared_folder

log = logging.getLogger(__name__)

_LOG_SCHEMA = (
    "subreddit string, inserted long, skipped long, failed long, run int, batch int"
)
_STORED_FIELDS = [
    name
    for name in schemas.RAW_COMMENT.names
    if name not in ("subreddit", "link_permalink")
]


def backfill_comments(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    load_log: str,
    start: str | None = None,
    end: str | None = None,
    communities: Sequence[str] | None = None,
    registry: str | None = None,
    batch_bytes: int = 64 << 30,
    batches: int | None = None,
    stop_after: int | None = None,
    source_format: str = "parquet",
) -> DataFrame:
    """Load new comments from threads created in a time range, or from all threads if no range is given.

    Documents are loaded in fetch order, about ``batch_bytes`` of input per batch, unless ``batches`` sets
    the batch count. If the load log has an incomplete run, that run is resumed; otherwise a new one
    starts. ``stop_after`` limits the number of batches processed by this call. Failed rows are
    quarantined under ``comments`` and malformed documents under ``documents``. Returns the run's
    inserted, skipped and failed counts per community.
    """
    span = None if start is None and end is None else TimeRange.parse(start, end)
    names = None if communities is None else normalize_names(communities)
    docs = read_landed(spark, source, schemas.THREAD_DOCS, source_format, quarantine)
    if batches is None:
        batches = max(math.ceil(files.size_in_bytes(spark, source) / batch_bytes), 1)
    scope = {
        "source": source,
        "target": target,
        "range": span and f"{span.start} to {span.end}",
        "communities": names,
    }
    run_id, upper_bounds = _start_or_resume_run(docs, load_log, scope, batches)

    loader = CommentLoader(
        spark,
        target,
        f"{quarantine}/comments",
        f"{load_log}/run={run_id}",
        ("fetch_id", "position"),
        registry,
    )
    pending_batches = [
        batch for batch in range(len(upper_bounds)) if not loader.is_finished(batch)
    ]
    for batch in pending_batches[:stop_after]:
        batch_df = docs.filter(col("fetch_id") <= upper_bounds[batch])
        if batch > 0:
            batch_df = batch_df.filter(col("fetch_id") > upper_bounds[batch - 1])
        with files.temporary_folder(spark, shared_folder(spark), "threads") as temp_dir:
            loader.load(
                batch,
                partial(
                    _select_comments,
                    batch_df,
                    span,
                    names,
                    f"{quarantine}/documents",
                    temp_dir,
                ),
            )
        log.info(
            "backfill run %d: finished batch %d of %d",
            run_id,
            batch + 1,
            len(upper_bounds),
        )
    return backfill_summary(spark, load_log).filter(col("run") == run_id)


def backfill_summary(spark: SparkSession, load_log: str) -> DataFrame:
    """Return the inserted, skipped and failed comment counts per run and community from a load log."""
    log_df = spark.read.schema(_LOG_SCHEMA).parquet(load_log)
    return log_df.groupBy("run", "subreddit").agg(
        *(F.sum(status).alias(status) for status in STATUSES)
    )


def has_pending_batches(spark: SparkSession, load_log: str) -> bool:
    """Check whether the latest run in a load log has pending batches."""
    run_id, plan = _get_last_run(spark, load_log)
    return len(
        files.list_partition_values(spark, f"{load_log}/run={run_id}", "batch")
    ) < len(plan["ends"])


def read_thread_comments(
    docs: DataFrame,
    unreadable: str,
    fields: Sequence[str],
    thread_filter: ThreadPredicate | None = None,
    work: str | None = None,
) -> DataFrame:
    """Flatten threads into comments with the given ``fields``, staged in ``work``. Quarantine malformed documents."""
    parsed_df = materialize(walk_threads(docs, fields, thread_filter), work)
    set_aside(filter_malformed_documents(parsed_df), unreadable, ["fetch_id"])
    return flatten_threads(parsed_df)


def _select_comments(
    docs: DataFrame,
    span: TimeRange | None,
    names: list[str] | None,
    unreadable: str,
    work: str,
) -> DataFrame:
    """Return normalized comments from the selected threads, filtering on submission time rather than comment time."""
    epoch_bounds = span and span.around()
    communities = None if names is None else set(names)

    def passes_prefilter(community: str | None, created_utc: float | None) -> bool:
        in_range = (
            epoch_bounds is None
            or created_utc is not None
            and epoch_bounds[0] <= created_utc <= epoch_bounds[1]
        )
        return in_range and (
            communities is None
            or community is not None
            and community.lower() in communities
        )

    comments_df = read_thread_comments(
        docs, unreadable, _STORED_FIELDS, passes_prefilter, work
    )
    if span:
        comments_df = comments_df.filter(
            span.contains(from_epoch("thread.created_utc"))
        )
    return normalize_comments(
        comments_df.select("fetch_id", "position", "thread.subreddit", "comment.*")
    )


def _start_or_resume_run(
    docs: DataFrame, load_log: str, scope: dict, batches: int
) -> tuple[int, list[int]]:
    """Start or resume a run, returning its id and the inclusive ``fetch_id`` upper bound of each batch.

    The bounds are persisted when a run starts, so late-arriving documents do not shift them.
    """
    spark = docs.sparkSession
    run_id, plan = _get_last_run(spark, load_log)
    if has_pending_batches(spark, load_log):
        if plan["scope"] != scope:
            raise ValueError(
                f"run {run_id} is unfinished; resume it with {plan['scope']} or use another load log"
            )
        return run_id, plan["ends"]
    if batches < 1:
        raise ValueError(f"a backfill needs at least one batch, got {batches}")
    quantiles = percentile_approx(
        "fetch_id", [(batch + 1) / batches for batch in range(batches)]
    )
    split_points, max_fetch_id = docs.agg(quantiles, F.max("fetch_id")).first()
    upper_bounds = (
        [] if max_fetch_id is None else sorted({*split_points[:-1], max_fetch_id})
    )
    with files.staged(spark, f"{load_log}/run={run_id + 1}") as staging_dir:
        files.write_text(
            spark,
            f"{staging_dir}/_plan.json",
            json.dumps({"scope": scope, "ends": upper_bounds}),
        )
    return run_id + 1, upper_bounds


def _get_last_run(spark: SparkSession, load_log: str) -> tuple[int, dict]:
    """Return the id and plan of the latest run, or run 0 with no batches if the log is empty."""
    run_id = max(
        map(int, files.list_partition_values(spark, load_log, "run")), default=0
    )
    return run_id, (
        json.loads(files.read_text(spark, f"{load_log}/run={run_id}/_plan.json"))
        if run_id
        else {"ends": []}
    )

"""Exactly-once loading of numbered comment batches, shared by backfills and the live feed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from hubbub.jobs.maintenance import add_to_registry
from hubbub.operators.loading import (
    with_load_status,
    summarize_load,
    filter_new_rows,
    filter_by_status,
)
from hubbub.session import run_concurrently
from hubbub.sources import files, schemas
from hubbub.sources.id_index import IdIndex
from hubbub.sources.landed import filter_readable, set_aside_unreadable
from hubbub.sources.quarantine import set_aside
from hubbub.sources.tables import append_comments, read_or_empty

# Appends comments to the table at a path.
Append = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class CommentLoader:
    """Loads batches into ``target`` and records each completed batch and its counts in ``log``.

    Each row's load status is saved to a write-ahead log before anything is appended. A batch retried after
    a crash reuses those statuses instead of reclassifying its rows against a table that may already contain
    them, so it writes no duplicates and reports the same counts as an uninterrupted run. ``order`` lists the
    columns that identify and order source rows. Only one loader may write to a table at a time.
    If ``index`` is set, existing ids are looked up there instead of in the table.
    """

    spark: SparkSession
    target: str
    quarantine: str
    log: str
    order: Sequence[str]
    registry: str | None = None
    index: IdIndex | None = None
    append: Append = append_comments

    def counts_folder(self, batch: int) -> str:
        """Return the path that holds a batch's per-community counts once it completes."""
        return f"{self.log}/batch={batch}"

    def is_finished(self, batch: int) -> bool:
        """Check whether the log records the batch as complete."""
        return files.exists(self.spark, self.counts_folder(batch))

    def load(
        self,
        batch: int,
        get_cleaned_rows: Callable[[], DataFrame],
        extra_metrics: Sequence[Column] = (),
    ) -> None:
        """Load a batch unless it is already complete. ``extra_metrics`` are additional aggregates to log."""
        if self.is_finished(batch):
            return
        read_target = partial(read_or_empty, self.spark, self.target, schemas.COMMENTS)

        def classify_rows() -> DataFrame:
            cleaned_df = get_cleaned_rows()
            existing_df = (
                self.index.near(cleaned_df, read_target)
                if self.index
                else read_target()
            )
            return with_load_status(
                cleaned_df, existing_df, self.order, schemas.COMMENT_LIMITS
            )

        with files.write_ahead(self.spark, self.log, batch, classify_rows) as (
            classified_df,
            is_retry,
        ):
            inserted_df = filter_by_status(classified_df, "inserted")
            new_df = (
                filter_new_rows(inserted_df, read_target()) if is_retry else inserted_df
            )
            counts_df = summarize_load(classified_df, ["subreddit"], extra_metrics)
            with files.staged(self.spark, self.counts_folder(batch)) as staging_dir:
                write_tasks = [
                    partial(self.append, new_df, self.target),
                    partial(
                        set_aside,
                        filter_readable(filter_by_status(classified_df, "failed")),
                        self.quarantine,
                        self.order,
                    ),
                    partial(set_aside_unreadable, classified_df, self.quarantine),
                    partial(counts_df.write.parquet, staging_dir),
                ]
                if self.registry:
                    write_tasks.append(
                        partial(add_to_registry, inserted_df, self.registry)
                    )
                run_concurrently(self.spark, *write_tasks)
            if self.index:
                self.index.add(inserted_df)

"""Intermediate results, materialized to the cluster's shared storage so that they survive executor loss."""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hubbub.session import is_local, settings
from hubbub.sources import files

_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ADJUSTING = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hubbub-"))
    return configured_dir or sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared folder for the lifetime of the application."""
    return files.make_temporary_folder(spark, shared_folder(spark), label)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write rows as Parquet to ``folder``, or to a new scratch folder, and read them back.

    Besides truncating the lineage, this gives the optimizer accurate size statistics, so it broadcasts
    the result only if it really is small.
    """
    spark = rows.sparkSession
    path = f"{folder or make_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """:func:`materialize` the rows and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


class Workspace:
    """Manages a job's intermediate tables, deleting each one when it is released.

    A step's shuffle files are cleaned up as soon as its table is written, so peak disk usage is that of the
    largest step rather than the sum of all steps. As a context manager it releases all tables on exit;
    use :meth:`keep` for a result that must outlive the block.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._removers: dict[DataFrame, Callable[[], None]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        self.release(*self._removers)

    def save(self, rows: DataFrame) -> DataFrame:
        """:func:`materialize` rows in a folder managed by this workspace."""
        folder, cleanup = files.make_removable_folder(
            self.spark, shared_folder(self.spark), "step"
        )
        materialized_df = self._write(rows, folder)
        self._removers[materialized_df] = cleanup
        return materialized_df

    def save_measured(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """:meth:`save` the rows and compute an aggregate metric in the same pass."""
        observation = Observation()
        materialized_df = self.save(rows.observe(observation, metric.alias("value")))
        return materialized_df, observation.get["value"]

    def keep(self, rows: DataFrame) -> DataFrame:
        """:func:`materialize` rows for the lifetime of the application."""
        return self._write(rows, None)

    def release(self, *tables: DataFrame) -> None:
        """Delete tables that are no longer needed. Tables not saved by this workspace are ignored."""
        for table in tables:
            if table in self._removers:
                self._removers.pop(table)()

    def _write(self, rows: DataFrame, folder: str | None) -> DataFrame:
        with ExitStack() as stack:
            # The setting is session-wide, so only one concurrent writer may override and restore it.
            if _ADJUSTING.acquire(blocking=False):
                stack.callback(_ADJUSTING.release)
                stack.enter_context(settings(self.spark, _DROP_SHUFFLE_FILES))
            return materialize(rows, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[int]:
    """Cache rows on the executors for the duration of the block, and yield the row count.

    The rows are computed once and the optimizer knows their size. The lineage is preserved, so partitions
    on a lost executor are recomputed, and no files accumulate on disk in a long-running stream.
    """
    try:
        yield rows.persist().count()
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint, which is cheaper than :func:`materialize` for rows read only once."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()

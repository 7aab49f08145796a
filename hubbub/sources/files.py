"""File utilities and atomic writes for Hadoop-compatible file systems."""

import posixpath
import secrets
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

_WRITERS_PER_PARTITION = 8


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether a folder exists and is not empty."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under a path, which may be a glob pattern."""
    fs, glob_path = _get_fs_and_path(spark, path)
    statuses = fs.globStatus(glob_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def make_removable_folder(
    spark: SparkSession, parent: str, label: str
) -> tuple[str, Callable[[], None]]:
    """Create a folder with :func:`make_temporary_folder` and return its path and a callback to delete it early."""
    temp_path = make_temporary_folder(spark, parent, label)

    def cleanup() -> None:
        fs, hadoop_path = _get_fs_and_path(spark, temp_path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return temp_path, cleanup


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a folder created by :func:`make_temporary_folder` and delete it when the block exits."""
    temp_path, cleanup = make_removable_folder(spark, parent, label)
    try:
        yield temp_path
    finally:
        cleanup()


def list_partition_values(spark: SparkSession, path: str, name: str) -> list[str]:
    """List the values of the ``name=value`` partition folders directly under ``path``."""
    fs, glob_path = _get_fs_and_path(spark, f"{path}/{name}=*")
    statuses = fs.globStatus(glob_path) or []
    return [status.getPath().getName().partition("=")[2] for status in statuses]


@contextmanager
def staged(spark: SparkSession, path: str, replace: bool = False) -> Iterator[str]:
    """Yield a hidden staging path and commit it to ``path`` with a single rename if the block succeeds.

    Readers never see partial output, provided that the file system renames folders atomically.
    If the block fails, the staging folder is deleted and ``path`` is left unchanged. With ``replace``,
    existing data at ``path`` is moved to a sibling backup whose name starts with ``_replaced``.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    staging_path = posixpath.join(parent, f"_staging-{uuid.uuid4().hex}")
    try:
        yield staging_path
        if exists(spark, path):
            if not replace:
                raise FileExistsError(
                    f"{path} was written by another run in the meantime"
                )
            _rename(
                spark,
                path,
                posixpath.join(parent, f"_replaced-{name}-{uuid.uuid4().hex}"),
            )
        _rename(spark, staging_path, path)
    except BaseException:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        fs.delete(hadoop_path, True)
        raise


def write_once(rows: DataFrame, path: str) -> Callable[[], None]:
    """Write rows to ``path`` as Parquet, skipping the write if an earlier attempt already committed.

    Returns a cleanup callback that deletes the output, or a no-op if the write was skipped.
    """
    fs, hadoop_path = _get_fs_and_path(rows.sparkSession, path)
    if fs.exists(hadoop_path):
        return lambda: None
    with staged(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)
    return lambda: fs.delete(hadoop_path, True)


def rebalance_by_partition(rows: DataFrame, partition: str) -> DataFrame:
    """Rebalance by partition column and salt to limit file count without writing a large partition in one task.

    Adaptive execution coalesces small salted partitions and splits large ones.
    """
    salted_df = rows.withColumn(
        "_salt", pmod(xxhash64(*rows.columns), lit(_WRITERS_PER_PARTITION))
    )
    return salted_df.hint("rebalance", partition, "_salt").drop("_salt")


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that commits only the given rows.

    Hadoop's committer commits all completed task output under its application attempt id, including
    output left by a killed application. A random attempt id prevents committing that stale output.
    """
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(30) + 1
    )


@contextmanager
def write_ahead(
    spark: SparkSession, folder: str, step: int, compute: Callable[[], DataFrame]
) -> Iterator[tuple[DataFrame, bool]]:
    """Journal a step's rows before processing. Yields the rows and whether they were recovered from an earlier attempt.

    A journal written by this call is deleted if the block succeeds and retained for the next attempt if it fails.
    """
    journal_path = f"{folder}/_journal-{step}"
    if exists(spark, journal_path):
        yield spark.read.parquet(f"{journal_path}/rows"), True
        return
    df = compute()
    with staged(spark, journal_path) as staging_path:
        df.write.parquet(f"{staging_path}/rows")
    yield spark.read.schema(df.schema).parquet(f"{journal_path}/rows"), False
    fs, hadoop_path = _get_fs_and_path(spark, journal_path)
    fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, source_path = _get_fs_and_path(spark, path)
    if not fs.rename(source_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

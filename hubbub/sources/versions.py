"""Versioned tables and reports, updated by publishing a new version alongside the old ones.

Each version is a Parquet folder, ``version=N``, that is published atomically. An interrupted run
therefore leaves the previous version current, and readers never see a partial update.
"""

from collections.abc import Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hubbub.sources import files


def list_versions(spark: SparkSession, path: str) -> list[int]:
    """Return the published version numbers, oldest first."""
    return sorted(map(int, files.list_partition_values(spark, path, "version")))


def get_latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest version, or ``path`` itself if it is not versioned."""
    versions = list_versions(spark, path)
    return f"{path}/version={versions[-1]}" if versions else path


def stage_version(
    spark: SparkSession, path: str, version: int | None = None
) -> AbstractContextManager[str]:
    """Provide a staging folder that is published as the next version (or as ``version``) if the block succeeds."""
    if version is None:
        version = max(list_versions(spark, path), default=-1) + 1
    return files.staged(spark, f"{path}/version={version}")


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Publish a DataFrame as the latest version of a report and read it back."""
    spark = df.sparkSession
    with stage_version(spark, path) as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(get_latest_version_path(spark, path))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a report."""
    return spark.read.parquet(get_latest_version_path(spark, path))


@dataclass(frozen=True)
class PartitionedTable:
    """A versioned table in which each version contains only the partitions that it overwrote.

    ``schema`` includes the ``partition`` column, whose values must be plain words or numbers.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    def read(self, partitions: Iterable[str | int] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (default: all)."""
        paths = self._current_folders()
        selected_partitions = (
            paths.keys()
            if partitions is None
            else paths.keys() & set(map(str, partitions))
        )
        reader = self.spark.read.schema(self.schema)
        if selected_partitions:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*(paths[value] for value in selected_partitions)).select(
            *self.schema.names
        )

    def replace(self, df: DataFrame, partitions: Iterable[str | int]) -> None:
        """Publish a version that overwrites the partitions present in ``df`` and those listed in ``partitions``."""
        with stage_version(self.spark, self.path) as staging_path:
            rebalanced_df = files.rebalance_by_partition(
                df.select(*self.schema.names), self.partition
            )
            rebalanced_df.write.partitionBy(self.partition).parquet(staging_path)
            for value in partitions:
                files.make_folder(
                    self.spark, f"{staging_path}/{self.partition}={value}"
                )

    def rebuild(self, df: DataFrame) -> None:
        """Publish a version that overwrites the entire table."""
        self.replace(df, self._current_folders())

    def _current_folders(self) -> dict[str, str]:
        version_paths = (
            f"{self.path}/version={version}"
            for version in list_versions(self.spark, self.path)
        )
        return {
            value: f"{version_path}/{self.partition}={value}"
            for version_path in version_paths
            for value in files.list_partition_values(
                self.spark, version_path, self.partition
            )
        }

"""Range-partitioned tables in which an update rewrites only the files that contain the changed keys."""

import json
import posixpath
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, get, lit, when
from pyspark.sql.types import StructType

from hubbub.functions.columns import string_array_literal
from hubbub.sources import files
from hubbub.sources.scratch import Workspace
from hubbub.sources.versions import stage_version, list_versions

# Target number of ranges per table, subject to the minimum and maximum rows per range.
_RANGES = 16
_FEWEST_ROWS, _MOST_ROWS = 250, 2_000_000


class _Range(NamedTuple):
    least: str
    rows: int
    file: str


@dataclass(frozen=True)
class RangePartitionedTable:
    """A versioned Parquet table whose files each hold one range of a non-null string ``key``.

    Range boundaries are derived from the data, and an oversized range is split on its next write. IDs are
    sequential and recent ones change most often, so a merge touches few ranges. Each version contains
    the files that it rewrote and a manifest of all active files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str = "id"

    def range_number(self) -> Column:
        """Return the index of the range that each row's key falls into in the current version."""
        return _bisect_right(col(self.key), [r.least for r in self._ranges()[1:]])

    def read(self, range_numbers: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given ranges (default: all). No other file is listed or opened."""
        ranges = self._ranges()
        selected_ranges = (
            [ranges[i] for i in range_numbers]
            if ranges and range_numbers is not None
            else ranges
        )
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{r.file}" for r in selected_ranges)
        )

    def replace(
        self, df: DataFrame, range_numbers: Collection[int] | None = None
    ) -> None:
        """Publish a version that overwrites the given ranges (default: all). Every row must fall within them."""
        replaced = None if range_numbers is None else set(range_numbers)
        retained_ranges = [
            r
            for i, r in enumerate(self._ranges())
            if replaced is not None and i not in replaced
        ]
        # New files must not overlap a retained range, so each gap between retained ranges gets its own files.
        gap_index = _bisect_right(col(self.key), [r.least for r in retained_ranges])
        indexed_df = df.select(*self.schema.names, gap_index.alias("gap"))
        version = max(list_versions(self.spark, self.path), default=-1) + 1
        with Workspace(self.spark) as workspace, stage_version(
            self.spark, self.path, version
        ) as staging_path:
            indexed_df, row_count = workspace.save_measured(indexed_df, count("*"))
            total_rows = row_count + sum(r.rows for r in retained_ranges)
            num_partitions = round(
                row_count / min(max(total_rows / _RANGES, _FEWEST_ROWS), _MOST_ROWS)
            )
            sorted_df = indexed_df.repartitionByRange(
                max(num_partitions, 1), self.key
            ).sortWithinPartitions("gap", self.key)
            sorted_df.write.partitionBy("gap").parquet(staging_path)
            manifest = json.dumps(
                sorted(retained_ranges + self._describe(staging_path, version))
            )
            files.write_text(self.spark, f"{staging_path}/_ranges.json", manifest)

    def _describe(self, staging_path: str, version: int) -> list[_Range]:
        written_df = self.spark.read.schema(self.schema).parquet(staging_path)
        file_stats = (
            written_df.groupBy("_metadata.file_path")
            .agg(F.min(self.key), count("*"))
            .collect()
        )
        return [
            _Range(
                min_key,
                row_count,
                posixpath.join(f"version={version}", *path.split("/")[-2:]),
            )
            for path, min_key, row_count in file_stats
        ]

    def _ranges(self) -> list[_Range]:
        versions = list_versions(self.spark, self.path)
        if not versions:
            return []
        manifest = files.read_text(
            self.spark, f"{self.path}/version={versions[-1]}/_ranges.json"
        )
        return [_Range(*entry) for entry in json.loads(manifest)]


def _bisect_right(key: Column, boundaries: list[str]) -> Column:
    """Count the ascending boundaries that are less than or equal to the key, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(string_array_literal(boundaries), index + step - 1) <= key, index + step
        ).otherwise(index)

    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    return aggregate(lit(steps), lit(0), advance) if boundaries else lit(0)

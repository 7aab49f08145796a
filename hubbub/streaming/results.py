"""Result tables that are updated incrementally by each micro-batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubbub.sources import files
from hubbub.sources.versions import stage_version, list_versions


@dataclass(frozen=True)
class ResultTable:
    """A keyed merge-on-read table whose update cost scales with the change rather than the table size.

    Each batch is written once to its own directory, so replaying a batch is idempotent. Reads aggregate
    the rows for each key with ``merge``: ``max`` when batches write running totals, and ``sum`` when
    they write increments. Every ``fold_every`` batches the table is compacted into a new version,
    which limits the number of directories to read.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    merge: Callable[[str], Column] = F.max
    fold_every: int = 50

    @property
    def starting_folder(self) -> str:
        """Path of the optional initial snapshot, which precedes the first batch."""
        return f"{self.path}/version=0"

    def update(self, batch_id: int, batch_df: DataFrame) -> None:
        """Write one batch of changes, compacting the table when due."""
        files.write_once(batch_df, f"{self.path}/changes/batch={batch_id}")
        if batch_id + 1 - self._folded_batches() >= self.fold_every:
            with stage_version(self.spark, self.path, batch_id + 1) as staging_dir:
                self.read().write.parquet(staging_dir)

    def read(self) -> DataFrame:
        """Return the latest snapshot merged with all subsequent changes."""
        batch_id = self._folded_batches()
        snapshot_path = f"{self.path}/version={batch_id}"
        paths = [snapshot_path] if files.exists(self.spark, snapshot_path) else []
        while files.exists(
            self.spark, change_path := f"{self.path}/changes/batch={batch_id}"
        ):
            paths.append(change_path)
            batch_id += 1
        df = self.spark.read.schema(self.schema).parquet(*paths)
        agg_exprs = [
            self.merge(name).alias(name) for name in df.columns if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs)

    def _folded_batches(self) -> int:
        """Return the number of compacted batches. Version N contains all batches before N."""
        return max(list_versions(self.spark, self.path), default=0)

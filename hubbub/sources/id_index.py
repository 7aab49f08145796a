"""An index of existing ids for long-running jobs. Lookup cost scales with batch size rather than table size."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, isnotnull

from hubbub.sources import schemas
from hubbub.sources.ranged import RangePartitionedTable
from hubbub.sources.scratch import Workspace, make_scratch_folder

ID_SCHEMA = schemas.struct(id=schemas.TEXT)


class IdIndex:
    """A range-partitioned index of a table's ids in scratch space, for use by the table's only writer.

    Each batch reads only the range partitions covering its ids, plus a file of recent additions that is
    compacted into the partitions once it reaches ``fold_at`` ids. The index is scoped to one run, so a failure
    cannot leave it stale. It is built lazily on the second batch, so a single-batch run reads the table directly.
    """

    def __init__(self, spark: SparkSession, fold_at: int = 200_000):
        self._work = Workspace(spark)
        self._fold_at = fold_at
        self._asked = False
        self._ranges: RangePartitionedTable | None = None
        self._recent: DataFrame | None = None

    def near(
        self, batch_df: DataFrame, read_table: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return candidate ids from the table, including every id that also appears in the batch."""
        if not self._asked:
            self._asked = True
            return read_table().select("id")
        if self._ranges is None:
            self._ranges = RangePartitionedTable(
                batch_df.sparkSession,
                make_scratch_folder(batch_df.sparkSession, "ids"),
                ID_SCHEMA,
            )
            self._ranges.replace(read_table().filter(isnotnull("id")))
            self._recent = self._ranges.read([])
        return self._ranges.read(self._numbers(batch_df)).union(self._recent)

    def add(self, df: DataFrame) -> None:
        """Add the ids of newly appended rows to the index, if it has been built."""
        if self._ranges is None:
            return
        recent_df, recent_count = self._work.save_measured(
            self._recent.union(df.select("id")).hint("rebalance"), count("*")
        )
        self._work.release(self._recent)
        self._recent = recent_df
        if recent_count >= self._fold_at:
            range_numbers = self._numbers(recent_df)
            self._ranges.replace(
                self._ranges.read(range_numbers).union(recent_df), range_numbers
            )
            self._work.release(recent_df)
            self._recent = self._ranges.read([])

    def _numbers(self, df: DataFrame) -> list[int]:
        return (
            df.filter(isnotnull("id"))
            .agg(collect_set(self._ranges.range_number()))
            .first()[0]
        )

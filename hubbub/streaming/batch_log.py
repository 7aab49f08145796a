"""A log of each micro-batch's rows, stored alongside the stream's checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from hubbub.sources import files, schemas
from hubbub.streaming.feed import Feed

BATCHES_PER_BUNDLE = 200


class BatchLog:
    """Stores one folder per micro-batch, tagging each row with its ``batch`` ID.

    With ``remember`` set, batch folders are periodically compacted into bundles of a few files. Folders written
    by this run can then be deleted, which bounds the number that a downstream stream has to list.
    """

    def __init__(self, feed: Feed, columns: StructType, remember: bool = False):
        self.folder = f"{feed.checkpoint}/recorded"
        self.schema = StructType([*columns, StructField("batch", schemas.LONG)])
        self._bundles = f"{feed.checkpoint}/bundled" if remember else None
        self._removers: dict[int, Callable[[], None]] = {}
        self._latest = 0

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch idempotently, keeping any earlier attempt's output, and return the stored rows."""
        spark, (bundle_id, offset) = rows.sparkSession, divmod(
            batch_id, BATCHES_PER_BUNDLE
        )
        if (
            self._bundles
            and bundle_id
            and not offset
            and not files.exists(
                spark, bundle_path := f"{self._bundles}/{bundle_id - 1}"
            )
        ):
            bundle_df = self.read(spark, range(batch_id - BATCHES_PER_BUNDLE, batch_id))
            files.write_once(
                bundle_df.repartitionByRange("id").sortWithinPartitions("id"),
                bundle_path,
            )
        batch_df = rows.withColumn("batch", lit(batch_id).cast("long")).select(
            *self.schema.names
        )
        self._removers[batch_id], self._latest = (
            files.write_once(batch_df, f"{self.folder}/{batch_id}"),
            batch_id,
        )
        return self.read(spark, range(batch_id, batch_id + 1))

    def read(self, spark: SparkSession, batch_ids: range) -> DataFrame:
        """Read the rows of a contiguous range of batches."""
        paths = []
        for start_id in range(
            batch_ids.start - batch_ids.start % BATCHES_PER_BUNDLE,
            batch_ids.stop,
            BATCHES_PER_BUNDLE,
        ):
            if self._bundles and files.exists(
                spark,
                bundle_path := f"{self._bundles}/{start_id // BATCHES_PER_BUNDLE}",
            ):
                paths.append(bundle_path)
            else:
                uncompacted_ids = range(
                    max(start_id, batch_ids.start),
                    min(start_id + BATCHES_PER_BUNDLE, batch_ids.stop),
                )
                paths += [f"{self.folder}/{batch_id}" for batch_id in uncompacted_ids]
        in_batch_range = col("batch").between(batch_ids.start, batch_ids.stop - 1)
        return spark.read.schema(self.schema).parquet(*paths).filter(in_batch_range)

    def retire(self, last_consumed_id: int) -> None:
        """Delete this run's batch folders through ``last_consumed_id``, except those awaiting compaction."""
        if self._bundles:
            last_consumed_id = min(
                last_consumed_id, self._latest - self._latest % BATCHES_PER_BUNDLE - 1
            )
        for batch_id in [
            batch_id for batch_id in self._removers if batch_id <= last_consumed_id
        ]:
            self._removers.pop(batch_id)()

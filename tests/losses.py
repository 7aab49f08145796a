"""Fault injection that simulates executor failures by repeatedly dropping Spark's shuffle output."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

from hubbub.session import settings


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Unregister all shuffle output whenever a job starts inside the block, and assert that at least one job started."""
    finished = threading.Event()
    with ThreadPoolExecutor(1) as pool, settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        injection_future = pool.submit(_inject_job_failures, spark, finished)
        try:
            yield
        finally:
            finished.set()
    assert injection_future.result() > 0


def _inject_job_failures(spark: SparkSession, finished: threading.Event) -> int:
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    status_tracker = spark.sparkContext.statusTracker()
    seen_job_ids = set()
    while not finished.wait(0.002):
        if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
            map_output_tracker.removeOutputsOnExecutor(executor_id)
            seen_job_ids |= new_job_ids
    return len(seen_job_ids)

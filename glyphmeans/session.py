"""Helpers for creating a Spark session or working with an existing one."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# A Python worker buffers several Arrow batches at a time and retains that memory between tasks.
# By default, a batch of vectors grows with its partition, up to 64 MB.
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# An image takes about 200 bytes in Parquet and 6 kB once decoded. Spark's defaults assume far
# narrower rows, so use smaller input partitions and reader batches.
WIDE_ROW_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    **SMALL_ARROW_BATCH_SETTINGS,
}

# Disable the Spark UI and call-site capture (which slows down building every query plan), and
# clean up checkpoints once they are no longer referenced.
_NON_INTERACTIVE_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for wide vectors. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("glyphmeans").config(
        map=_NON_INTERACTIVE_SETTINGS
    )
    if master:
        builder = builder.master(master)
    return builder.config(map={**WIDE_ROW_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def preferred_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, without overriding any that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

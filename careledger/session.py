"""Spark session creation, configuration and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # An amount that overflows its type must fail the job instead of becoming null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The JVM does not JIT-compile methods above this size, which codegen can exceed on wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site costs ten JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# An appointment takes about 12 bytes in Parquet, so Spark's 128 MB default yields ten million rows per task.
SCAN_BYTES = 16 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default configuration, overridden by `settings`."""
    builder = SparkSession.builder.appName("careledger").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file scan partitions to `SCAN_BYTES`, unless the session already sets a limit.

    A task holds its input uncompressed in memory when aggregating it or shuffling it to over 200 partitions.
    """
    if spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(MAX_PARTITION_BYTES_KEY, SCAN_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(MAX_PARTITION_BYTES_KEY)


def run_concurrently[T](spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently so that small jobs do not leave executors idle.

    Wait for all jobs to finish, then return their results in order or raise the first failure.
    """
    # Jobs share the session config. Set the scan size here so the first to finish cannot unset it for the rest.
    with small_scans(spark), ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]

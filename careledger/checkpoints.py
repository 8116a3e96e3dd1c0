"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from careledger.storage.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_work_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder that all executors can access and that is deleted on application exit."""
    folder = _get_checkpoint_root(spark) / f"{prefix}-{uuid.uuid4().hex}"
    folder.create_until_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the checkpoint directory and return a DataFrame backed by the written files.

    Unlike caching, this survives executor loss and truncates the lineage. Unlike `DataFrame.checkpoint`, it
    computes the rows only once, gives Spark accurate size statistics and allows column pruning in later scans.
    """
    spark = rows.sparkSession
    return _write_and_reload(spark, rows, f"{create_work_folder(spark, 'rows')}/data")


def materialize_with_counts(
    rows: DataFrame, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialise `rows` and count the rows matching each SQL condition in a single pass."""
    observation = Observation()
    counts = [
        count_if(expr(condition)).alias(name) for name, condition in conditions.items()
    ]
    materialized = materialize(rows.observe(observation, *counts))
    return materialized, observation.get


@contextmanager
def briefly_materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise `rows` and delete the files on context exit, so they do not accumulate in long-running jobs."""
    root = _get_checkpoint_root(spark)
    name = root.new_name()
    try:
        yield _write_and_reload(spark, rows, f"{root.path}/{name}")
    finally:
        root.discard(name)


def _write_and_reload(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> Folder:
    """Return the configured checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="careledger-"))
    return Folder(spark, checkpoint_dir or sc.getCheckpointDir())

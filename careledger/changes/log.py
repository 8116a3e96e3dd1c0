"""Helpers for deduplicating, applying and batching change logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, unix_micros

from careledger.operators.skew import bounded_transform_by_key, salted_join

INSERT, DELETE = "I", "D"


def is_deletion() -> Column:
    """Return a predicate that matches delete operations."""
    return col("op") == DELETE


def get_latest_changes(log: DataFrame, key: str) -> DataFrame:
    """Deduplicate the log to the latest change per key, dropping changes with a null key.

    Spark keeps one change per key in each task before the shuffle, so hot keys do not cause skew.
    """
    window = Window.partitionBy(key).orderBy(desc("change_id"))
    ranked = log.filter(col(key).isNotNull()).withColumn(
        "_age", row_number().over(window)
    )
    return ranked.filter(col("_age") == 1).drop("_age")


def get_latest_upserts(log: DataFrame, key: str) -> DataFrame:
    """Return the latest change per key, excluding deleted records. Large logs are sorted in bounded-size tasks."""
    return bounded_transform_by_key(
        log, [key], lambda changes: get_latest_changes(changes, key)
    ).filter(~is_deletion())


def get_unchanged_rows(
    rows: DataFrame, log: DataFrame, key: str, key_rows: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose key does not appear in the log. See `salted_join` for `key_rows`."""
    changed_keys = bounded_transform_by_key(
        log, [key], lambda changes: changes.select(key).distinct()
    )
    return salted_join(
        rows, changed_keys, key, "left_anti", key_rows=key_rows, bounded=True
    )


def apply_changes(snapshot: DataFrame, log: DataFrame, key: str) -> DataFrame:
    """Apply the log to a snapshot. The latest change for a key replaces or deletes all rows with that key."""
    current = get_unchanged_rows(snapshot, log, key).unionByName(
        get_latest_upserts(log, key), allowMissingColumns=True
    )
    return current.to(snapshot.schema.toNullable())


def split_by_arrival_time(log: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split the log into at most `max_batches` equal intervals of `arrived_at`, in chronological order."""
    arrival_micros = unix_micros("arrived_at")
    min_arrival, max_arrival = log.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    if min_arrival is None:
        return []
    interval = (max_arrival - min_arrival) // max_batches + 1
    return [
        log.filter(
            f"arrived_at >= timestamp_micros({start}) AND arrived_at < timestamp_micros({start + interval})"
        )
        for start in range(min_arrival, max_arrival + 1, interval)
    ]

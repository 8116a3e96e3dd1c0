"""Slowly changing dimension (SCD) Type 2 history built from a snapshot and its change log."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, first, isnotnull, struct, when

from careledger.changes.log import is_deletion
from careledger.functions.days import to_date
from careledger.functions.money import amount
from careledger.functions.values import zero_to_null
from careledger.operators.ordered import ScanSpec, scan_in_order


def invoice_history(invoices: DataFrame, log: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each invoice's status, partial payment and payment date."""
    tracked_cols = {
        "invoice_status": col("zustand"),
        "partial_payment": zero_to_null(amount("teilzahlung")),
        "paid_date": to_date(zero_to_null("eingangsdatum")),
    }
    return build_record_versions(invoices, log, "id", tracked_cols).withColumnRenamed(
        "id", "invoice_id"
    )


def build_record_versions(
    snapshot: DataFrame, log: DataFrame, key: str, tracked_cols: Mapping[str, Column]
) -> DataFrame:
    """Build each record's versions, numbered from 1. A deletion or a change to `tracked_cols` closes a version.

    `opened_by` and `valid_from` are null for versions from the snapshot; `closed_by` and `valid_to` are
    null for current versions. A key that is duplicated in the snapshot has no known initial state, so
    its history starts at its first change.
    """
    state = struct(*[value.alias(name) for name, value in tracked_cols.items()])
    initial_states = snapshot.groupBy(key).agg(
        count("*").alias("copies"), first(state).alias("state")
    )
    changes = log.select(
        key, "change_id", "changed_at", when(~is_deletion(), state).alias("state")
    ).distinct()
    events = changes.unionByName(
        initial_states.filter("copies = 1").drop("copies"), allowMissingColumns=True
    )

    # A null state means the record does not exist, either after a deletion or before its first event.
    lag_spec = ScanSpec(["change_id"], previous={"before": struct("state")})
    with_previous_state = scan_in_order(
        events.filter(isnotnull(key)), [key], lag_spec, key_rows=log
    )
    transitions = with_previous_state.filter(
        ~col("state").eqNullSafe(col("before.state"))
    ).drop("before")

    version_spec = ScanSpec(
        ["change_id"],
        sums={"version": isnotnull("state").cast("int")},
        following={"closing": struct("change_id", "changed_at")},
    )
    versions = scan_in_order(transitions, [key], version_spec, key_rows=log)
    return versions.filter(isnotnull("state")).selectExpr(
        key,
        "CAST(version AS INT) AS version",
        "state.*",
        "change_id AS opened_by",
        "changed_at AS valid_from",
        "closing.change_id AS closed_by",
        "closing.changed_at AS valid_to",
    )

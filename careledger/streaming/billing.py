"""Streaming jobs on the invoice feed: prescription-to-invoice matching and dunning alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    struct,
)

from careledger.changes.log import INSERT, is_deletion
from careledger.checkpoints import briefly_materialized
from careledger.functions.dunning import reminder_level
from careledger.functions.money import amount
from careledger.operators.skew import salted_join
from careledger.storage.upserts import DELETED_COLUMN, REVISION_COLUMN, UpsertTable
from careledger.streaming.feeds import MergingFeedJob
from careledger.streaming.sinks import BatchTable, SnapshotLookup

MICROS_PER_SECOND = 1_000_000
MATCH_WINDOW_MICROS = 24 * 3600 * MICROS_PER_SECOND


class BillingMatch(MergingFeedJob):
    """Matches each prescription change that references an invoice to that invoice's insert within 24 hours.

    Either side can arrive first, with unbounded delay, so a stream-stream join could never evict its state.
    Processed changes are stored in Parquet instead, and each batch reads only those near its event-time range.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self._seen = BatchTable(
            spark,
            f"{state_dir}/seen",
            lambda changes: changes.sortWithinPartitions("micros"),
        )
        self._matches = BatchTable(spark, f"{state_dir}/matches")

    def prepare(
        self, receipt_changes: DataFrame, invoice_changes: DataFrame
    ) -> DataFrame:
        common_columns = ["change_id", "unix_micros(changed_at) AS micros"]
        billed_receipts = receipt_changes.filter(~is_deletion())
        billed_receipts = billed_receipts.selectExpr(
            "false AS is_invoice",
            *common_columns,
            "nr AS id",
            "rec_nummer AS invoice_number",
        )
        issued_invoices = invoice_changes.filter(col("op") == INSERT)
        issued_invoices = issued_invoices.selectExpr(
            "true AS is_invoice", *common_columns, "id", "nummer AS invoice_number"
        )
        return billed_receipts.union(issued_invoices).filter(
            col("invoice_number") != ""
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with briefly_materialized(self.spark, batch_df.distinct()) as deduplicated_df:
            seen_changes = self._seen_near(deduplicated_df)
            new_changes = deduplicated_df.join(
                seen_changes, ["is_invoice", "change_id"], "left_anti"
            )
            changes = new_changes.withColumn("is_new", lit(True)).unionByName(
                seen_changes.withColumn("is_new", lit(False))
            )
            # Write matches first: a replayed batch is treated as new until its changes are recorded as seen.
            self._matches.add(find_new_matches(changes), batch_id)
            self._seen.add(new_changes, batch_id)

    def result(self) -> DataFrame:
        """Return one row per match. `lag_seconds` is negative if the invoice came first."""
        return self._matches.read()

    def _seen_near(self, batch_df: DataFrame) -> DataFrame:
        min_micros, max_micros = (
            batch_df.agg(F.min("micros"), F.max("micros")).first()
            if self._seen.exists()
            else (None, None)
        )
        if min_micros is None:
            return batch_df.filter(lit(False))
        return self._seen.read().filter(
            col("micros").between(
                min_micros - MATCH_WINDOW_MICROS, max_micros + MATCH_WINDOW_MICROS
            )
        )


def find_new_matches(changes: DataFrame) -> DataFrame:
    """Return the matches in which at least one side is flagged `is_new`.

    The join key includes the day, which limits the fan-out of heavily reused invoice numbers to adjacent days.
    """
    day = expr(f"micros DIV {MATCH_WINDOW_MICROS}")
    payload = struct("change_id", "id", "micros", "is_new")
    billed_receipts = changes.filter("NOT is_invoice").select(
        "invoice_number", day.alias("day"), payload.alias("receipt")
    )
    issued_invoices = changes.filter("is_invoice").select(
        "invoice_number",
        explode(array(day - 1, day, day + 1)).alias("day"),
        payload.alias("invoice"),
    )
    return (
        salted_join(
            billed_receipts,
            issued_invoices,
            ["invoice_number", "day"],
            right_repeats=True,
        )
        .filter(
            f"(receipt.is_new OR invoice.is_new) AND abs(invoice.micros - receipt.micros) <= {MATCH_WINDOW_MICROS}"
        )
        .selectExpr(
            "receipt.change_id AS receipt_change_id",
            "invoice.change_id AS invoice_change_id",
            "receipt.id AS receipt_id",
            "invoice.id AS invoice_id",
            "invoice_number",
            f"(invoice.micros - receipt.micros) DIV {MICROS_PER_SECOND} AS lag_seconds",
        )
    )


class DunningAlerts(MergingFeedJob):
    """Emits one alert for each dunning level an invoice reaches above its level in the snapshot.

    Each alert references the earliest change that reached the level, and is updated if that change arrives late.
    """

    def __init__(self, spark: SparkSession, state_dir: str, invoices: DataFrame):
        super().__init__(spark, state_dir)
        levels = invoices.select(
            col("id").alias("invoice_id"), reminder_level().alias("level")
        )
        max_levels = (
            levels.filter("level > 0")
            .groupBy("invoice_id")
            .agg(F.max("level").alias("start"))
        )
        self._starting_levels = SnapshotLookup(
            f"{state_dir}/invoices", max_levels, "invoice_id"
        )
        self._alerts = UpsertTable(spark, f"{state_dir}/alerts", "alert")

    def prepare(self, changes: DataFrame) -> DataFrame:
        return changes.filter(
            col("id").isNotNull() & ~is_deletion() & (reminder_level() > 0)
        ).select(
            col("id").alias("invoice_id"),
            explode(sequence(lit(1), reminder_level())).alias("dunning_level"),
            "change_id",
            "changed_at",
            amount("betrag").alias("total_gross"),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        payload_columns = ["change_id", "changed_at", "total_gross"]
        alerts = (
            batch_df.groupBy("invoice_id", "dunning_level")
            .agg(*[min_by(name, "change_id").alias(name) for name in payload_columns])
            .join(self._starting_levels.read(batch_df), "invoice_id", "left")
            .filter("dunning_level > coalesce(start, 0)")
        )
        # The upsert keeps the highest revision, so invert change_id to give the earliest change precedence.
        metadata_columns = bitwise_not("change_id").alias(REVISION_COLUMN), lit(
            False
        ).alias(DELETED_COLUMN)
        self._alerts.merge(
            alerts.select(
                struct("invoice_id", "dunning_level").alias("alert"),
                *payload_columns,
                *metadata_columns,
            )
        )

    def result(self) -> DataFrame:
        """Return all alerts raised so far. Payments do not retract alerts."""
        return self._alerts.read().select(
            "alert.*", "change_id", "changed_at", "total_gross"
        )

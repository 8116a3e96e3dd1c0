"""Revenue and booking aggregates, maintained incrementally from the appointment feed.

Both jobs commit their totals before the state those totals are derived from. If a job stops between the
two writes, the replayed batch computes the same deltas, and the totals table skips it as already committed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    when,
    window,
)

from careledger.changes.log import INSERT, is_deletion, get_latest_changes
from careledger.checkpoints import briefly_materialized
from careledger.functions.days import month_of, plausible_day
from careledger.functions.money import ticks_to_euros, ticks
from careledger.functions.values import blank_to_null, payer
from careledger.operators.lookups import filter_by_keys
from careledger.operators.skew import salted_join
from careledger.session import run_concurrently
from careledger.storage.upserts import DELETED_COLUMN, REVISION_COLUMN, UpsertTable
from careledger.streaming.feeds import ROCKSDB_STATE_SETTINGS, MergingFeedJob
from careledger.streaming.sinks import BatchTable, RunningTotals, SnapshotLookup

REVENUE_GROUPS = ("appointment_month", "appointment_employee_short")


class MonthlyRevenue(MergingFeedJob):
    """Maintains revenue per month and employee as appointments are booked, moved, repriced, cancelled or deleted.

    Each appointment's contribution is stored so that its next change can retract it. An appointment
    is counted once per matching row in `receipts`, consistent with the treatment fact table.
    """

    def __init__(self, spark: SparkSession, state_dir: str, receipts: DataFrame):
        super().__init__(spark, state_dir)
        self._copies = receipts.groupBy(col("nr").alias("rez_nr")).agg(
            count("*").alias("copies")
        )
        self._stored_copies = SnapshotLookup(
            f"{state_dir}/receipts", self._copies, "rez_nr"
        )
        self._contributions = UpsertTable(spark, f"{state_dir}/contributions", "nr")
        self._totals = RunningTotals(spark, f"{state_dir}/totals", REVENUE_GROUPS)

    def seed(self, appointments: DataFrame) -> None:
        """Bootstrap the state from the snapshot that precedes the feed. No-op if already seeded."""
        active_appointments = appointments.filter(col("ausgefallen") == 0).select(
            *_contribution_columns()
        )

        def seed_contributions() -> None:
            if not self._contributions.storage.exists():
                self._contributions.load(active_appointments.filter(isnotnull("nr")))

        def seed_totals() -> None:
            if not self._totals.exists():
                self._totals.load(
                    _compute_revenue_deltas(
                        active_appointments.withColumn("sign", lit(1)), self._copies
                    )
                )

        run_concurrently(self.spark, seed_contributions, seed_totals)

    def prepare(self, changes: DataFrame) -> DataFrame:
        is_excluded = is_deletion() | ~col("ausgefallen").eqNullSafe(0)
        return changes.select(
            *_contribution_columns(), "change_id", is_excluded.alias(DELETED_COLUMN)
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_changes = get_latest_changes(batch_df, "nr").withColumnRenamed(
            "change_id", REVISION_COLUMN
        )
        with briefly_materialized(
            self.spark, self._contributions.winners(latest_changes)
        ) as updates:
            additions = (
                updates.filter(~col(DELETED_COLUMN))
                .drop(DELETED_COLUMN)
                .withColumn("sign", lit(1))
            )
            retractions = self._contributions.read(updates).withColumn("sign", lit(-1))
            with briefly_materialized(
                self.spark, additions.unionByName(retractions)
            ) as signed_df:
                self._totals.add(
                    _compute_revenue_deltas(
                        signed_df, self._stored_copies.read(signed_df)
                    ),
                    batch_id,
                )
            self._contributions.store(updates)

    def result(self) -> DataFrame:
        """Return the count and gross value of non-cancelled appointments per month and employee."""
        return self._totals.read().select(
            *REVENUE_GROUPS,
            col("count").alias("appointments"),
            ticks_to_euros("value").alias("appointment_gross_value"),
        )


def _contribution_columns() -> list[Column]:
    return [
        col("nr"),
        col("rez_nr"),
        month_of(plausible_day("datum")).alias("appointment_month"),
        blank_to_null("mit_kurzname").alias("appointment_employee_short"),
        ticks("brutto").alias("value"),
    ]


def _compute_revenue_deltas(
    signed_df: DataFrame, receipt_counts: DataFrame
) -> DataFrame:
    """Compute count and value deltas from contributions with a `sign` of 1 (addition) or -1 (retraction)."""
    joined_df = salted_join(signed_df, receipt_counts, "rez_nr")
    return joined_df.selectExpr(
        *REVENUE_GROUPS, "sign * copies AS count", "sign * copies * value AS value"
    )


class BookingsByPayer(MergingFeedJob):
    """Aggregates new bookings and their value per payer in seven-day windows that slide daily at midnight UTC.

    The payer comes from the prescription's latest change, falling back to the snapshot. A prescription
    can arrive after its bookings or change payer, so the job also consumes the prescription feed and
    reassigns the affected bookings. Later changes to an appointment do not retract its booking.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, state_dir: str, receipts: DataFrame):
        super().__init__(spark, state_dir)
        initial_payer_codes = receipts.groupBy(col("nr").alias("rez_nr")).agg(
            F.min("art").alias("first_code")
        )
        self._first_codes = SnapshotLookup(
            f"{state_dir}/receipts", initial_payer_codes, "rez_nr"
        )
        self._events = BatchTable(spark, f"{state_dir}/events", _aggregate_daily_events)
        self._totals = RunningTotals(
            spark, f"{state_dir}/totals", ["window_start", "payer"]
        )

    def prepare(
        self, appointment_changes: DataFrame, receipt_changes: DataFrame
    ) -> DataFrame:
        day = window("changed_at", "1 day")["start"]
        bookings = (
            appointment_changes.filter(col("op") == INSERT)
            .select(
                "change_id", "rez_nr", day.alias("day"), ticks("brutto").alias("value")
            )
            .dropDuplicates(["change_id"])
            .selectExpr("rez_nr", "day", "1L AS count", "value")
        )
        payer_changes = receipt_changes.filter(isnotnull("nr")).selectExpr(
            "nr AS rez_nr", "struct(change_id, art) AS change"
        )
        return bookings.unionByName(payer_changes, allowMissingColumns=True)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with briefly_materialized(self.spark, batch_df) as new_events:
            prior_state = self._first_codes.read(new_events)
            if self._events.exists():
                prior_state = prior_state.unionByName(
                    filter_by_keys(self._events.read(), new_events, "rez_nr"),
                    allowMissingColumns=True,
                )
            # Retract the prior state of each affected prescription, then add it back with the new events.
            signed_df = prior_state.withColumn(
                "sign", explode(lit([-1, 1]))
            ).unionByName(
                new_events.withColumn("sign", lit(1)), allowMissingColumns=True
            )
            self._totals.add(_compute_booking_deltas(signed_df), batch_id)
            self._events.add(new_events, batch_id)

    def result(self) -> DataFrame:
        """Return the booking count and gross value per window and payer."""
        return self._totals.read().select(
            "window_start",
            "payer",
            col("count").alias("bookings"),
            ticks_to_euros("value").alias("gross_value"),
        )


def _aggregate_daily_events(events: DataFrame) -> DataFrame:
    """Aggregate to one row per prescription and booking day, plus one for its latest change, sorted by prescription."""
    sums = [F.sum(name).alias(name) for name in ("count", "value")]
    return (
        events.groupBy("rez_nr", "day")
        .agg(*sums, F.max("change").alias("change"))
        .sortWithinPartitions("rez_nr")
    )


def _compute_booking_deltas(signed_df: DataFrame) -> DataFrame:
    """Compute booking count and value deltas, resolving each prescription's payer separately per `sign`.

    Events are pre-aggregated per prescription and day before the window function runs, and per day and
    payer before each row is expanded into its seven sliding windows.
    """
    receipt_window = Window.partitionBy("rez_nr", "sign")
    latest_change = F.max("change").over(receipt_window)
    payer_code = when(
        latest_change.isNull(), F.min("first_code").over(receipt_window)
    ).otherwise(latest_change["art"])
    return (
        signed_df.groupBy("rez_nr", "sign", "day")
        .agg(
            F.sum("count").alias("count"),
            F.sum("value").alias("value"),
            F.max("change").alias("change"),
            F.min("first_code").alias("first_code"),
        )
        .withColumn("code", payer_code)
        .filter(isnotnull("day"))
        .groupBy("day", payer("code").alias("payer"))
        .agg(expr("sum(sign * count) AS count"), expr("sum(sign * value) AS value"))
        .withColumn("window_start", window("day", "7 days", "1 day")["start"])
    )

"""Ingestion and data quality monitoring for the appointment feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from careledger.functions.days import plausible_day, to_date
from careledger.functions.money import amount
from careledger.functions.values import blank_to_null, to_boolean
from careledger.models.raw import pseudonymize_notes
from careledger.quality.rules import ERROR, PASS
from careledger.storage.upserts import DELETED_COLUMN, REVISION_COLUMN, UpsertTable
from careledger.streaming.feeds import ROCKSDB_STATE_SETTINGS, FeedJob, MergingFeedJob

LATENESS_THRESHOLD = timedelta(hours=24)

LANDED_SCHEMA = """
    change_id bigint, op string, changed_at timestamp, appointment_id bigint, receipt_id bigint,
    appointment_date date, is_cancelled boolean, gross_value decimal(10,4), text_pseudonym string,
    verdict string
"""


class AppointmentLanding(FeedJob):
    """Pseudonymises, deduplicates and appends appointment changes. Rows with a null key are quarantined.

    The state store holds only the change ids seen, and Spark's file sink commits each batch exactly once.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def result(self) -> DataFrame:
        """Return the accepted changes, including deletes."""
        return self._landed("accepted")

    def quarantined(self) -> DataFrame:
        """Return the changes quarantined for a null appointment id."""
        return self._landed("quarantined")

    def _writer(self, changes: DataFrame) -> DataStreamWriter:
        landed_df = pseudonymize_notes(changes).select(
            "change_id",
            "op",
            "changed_at",
            col("nr").alias("appointment_id"),
            col("rez_nr").alias("receipt_id"),
            to_date(plausible_day("datum")).alias("appointment_date"),
            to_boolean("ausgefallen").alias("is_cancelled"),
            amount("brutto").alias("gross_value"),
            col("text").alias("text_pseudonym"),
            when(isnull("nr"), "quarantined").otherwise("accepted").alias("verdict"),
        )
        writer = landed_df.dropDuplicates(["change_id"]).writeStream
        return (
            writer.format("parquet")
            .partitionBy("verdict")
            .option("path", f"{self.folder}/landed")
        )

    def _landed(self, verdict: str) -> DataFrame:
        landed_df = self.spark.read.schema(LANDED_SCHEMA).parquet(
            f"{self.folder}/landed"
        )
        return landed_df.filter(col("verdict") == verdict).drop("verdict")


class HourlyQuality(MergingFeedJob):
    """Computes hourly data quality metrics over all delivered rows, updating past hours when late data arrives.

    The state store holds one row of counters per hour.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self._hours = UpsertTable(spark, f"{state_dir}/hours", "hour_start")

    def prepare(self, changes: DataFrame) -> DataFrame:
        delay_micros = unix_micros("arrived_at") - unix_micros("changed_at")
        return changes.groupBy(
            window("changed_at", "1 hour")["start"].alias("hour_start")
        ).agg(
            count("*").alias("deliveries"),
            count_if(isnull("nr")).alias("null_keys"),
            count_if(plausible_day("datum").isNull()).alias("undated"),
            count_if(blank_to_null("mit_kurzname").isNull()).alias("unassigned"),
            count_if(
                delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)
            ).alias("late"),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.merge(
            batch_df.withColumns(
                {
                    REVISION_COLUMN: lit(batch_id).cast("bigint"),
                    DELETED_COLUMN: lit(False),
                }
            )
        )

    def result(self) -> DataFrame:
        """Return one row per hour, with status 'error' if any change in that hour had a null key."""
        status = when(col("null_keys") > 0, ERROR).otherwise(PASS)
        return self._hours.read().drop(REVISION_COLUMN).withColumn("status", status)

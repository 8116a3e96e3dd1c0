"""Incremental upserts into the raw appointment table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from careledger.changes.log import is_deletion, get_latest_changes
from careledger.models.raw import extract_appointments, pseudonymize_notes
from careledger.session import run_concurrently
from careledger.sources.schemas import APPOINTMENTS
from careledger.storage.upserts import DELETED_COLUMN, REVISION_COLUMN, UpsertTable


class LiveAppointments:
    """An upsert table of pseudonymised appointments, with a quarantine table for changes with a null key."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.table = UpsertTable(spark, f"{folder}/appointments", "nr")
        self._quarantine = UpsertTable(spark, f"{folder}/quarantine", "change_id")

    def load(self, appointments: DataFrame) -> None:
        """Initialise the table from a full snapshot."""
        self.table.load(extract_appointments(appointments))

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of changes. Late-arriving and duplicate changes are handled safely."""
        changes = pseudonymize_notes(changes).withColumn(
            REVISION_COLUMN, col("change_id")
        )
        latest_changes = get_latest_changes(changes, "nr").withColumn(
            DELETED_COLUMN, is_deletion()
        )
        null_key_changes = (
            changes.filter(col("nr").isNull())
            .distinct()
            .withColumn(DELETED_COLUMN, lit(False))
        )
        run_concurrently(
            self._spark,
            lambda: self.table.merge(
                latest_changes.selectExpr(
                    *APPOINTMENTS.names, REVISION_COLUMN, DELETED_COLUMN
                )
            ),
            lambda: self._quarantine.merge(null_key_changes),
        )

    def read(self) -> DataFrame:
        """Return the current appointments. `last_change_id` is null for rows unchanged since the snapshot."""
        return self.table.read().withColumnRenamed(REVISION_COLUMN, "last_change_id")

    def quarantined(self) -> DataFrame:
        """Return the deduplicated changes that were quarantined for having a null key."""
        return self._quarantine.read().drop(REVISION_COLUMN)

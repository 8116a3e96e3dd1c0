"""CDC jobs that read from a folder of snapshots and their change logs.

Jobs that maintain a table write it to `destination` (a temporary folder by default) and return its contents.
"""

from pyspark.sql import DataFrame, SparkSession

from careledger.changes import edits, history
from careledger.changes.appointments import LiveAppointments
from careledger.changes.log import split_by_arrival_time
from careledger.changes.treatment_fact import IncrementalTreatmentFact, LoggedTable
from careledger.checkpoints import create_work_folder
from careledger.sources.parquet import read_tables
from careledger.storage.tables import StoredTable


def upsert_appointments(
    spark: SparkSession, folder: str, destination: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert appointment changes in batches by arrival time, loading the snapshot on the first run only."""
    snapshot, log = read_tables(spark, folder, "termin", "termin_changes")
    appointments = LiveAppointments(
        spark, destination or create_work_folder(spark, "appointments")
    )
    if not appointments.table.storage.exists():
        appointments.load(snapshot)
    for batch in split_by_arrival_time(log, batches):
        appointments.merge(batch)
    return appointments.read()


def incremental_fact_refresh(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Refresh the treatment fact table from both change logs, building it first if it does not exist."""
    receipts = LoggedTable(*read_tables(spark, folder, "rezept", "rezept_changes"))
    appointments = LoggedTable(*read_tables(spark, folder, "termin", "termin_changes"))
    fact = IncrementalTreatmentFact(
        spark, destination or create_work_folder(spark, "fact")
    )
    if not fact.table.storage.exists():
        fact.load(receipts.snapshot, appointments.snapshot)
    fact.refresh(receipts, appointments)
    return fact.read()


def invoice_history(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each invoice's status, partial payment and payment date."""
    table = StoredTable(spark, destination or create_work_folder(spark, "history"))
    return table.overwrite(
        history.invoice_history(
            *read_tables(spark, folder, "rechnung", "rechnung_changes")
        )
    )


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue restatements caused by late entries and edits since the snapshot."""
    return edits.revenue_restatements(
        *read_tables(spark, folder, "termin", "termin_changes")
    )


def cancellation_notice(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate appointment cancellations and lost revenue by days of notice."""
    return edits.cancellation_notice(
        *read_tables(spark, folder, "termin", "termin_changes")
    )

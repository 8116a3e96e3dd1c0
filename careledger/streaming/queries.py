"""Entry points that run each streaming job over all changes available in a source directory.

Each job stores its state in `state_dir`, which defaults to a temporary directory. Rerunning with the
same `state_dir` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from careledger.checkpoints import create_work_folder
from careledger.sources.parquet import read_table, read_tables
from careledger.streaming.billing import BillingMatch, DunningAlerts
from careledger.streaming.feeds import read_feed
from careledger.streaming.landing import AppointmentLanding, HourlyQuality
from careledger.streaming.revenue import BookingsByPayer, MonthlyRevenue


def stream_land_appointments(
    spark: SparkSession, source_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Ingest the appointment feed, pseudonymising notes and dropping duplicate deliveries."""
    job = AppointmentLanding(spark, state_dir or create_work_folder(spark, "landing"))
    return job.catch_up(read_feed(spark, source_dir, "termin_changes"))


def stream_hourly_quality(
    spark: SparkSession, source_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count null keys, placeholder dates, unassigned appointments and late arrivals per hour of the feed."""
    job = HourlyQuality(spark, state_dir or create_work_folder(spark, "quality"))
    return job.catch_up(read_feed(spark, source_dir, "termin_changes"))


def stream_monthly_revenue(
    spark: SparkSession, source_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Compute revenue per month and employee from the snapshot and all subsequent changes."""
    appointments, receipts = read_tables(spark, source_dir, "termin", "rezept")
    job = MonthlyRevenue(
        spark, state_dir or create_work_folder(spark, "revenue"), receipts
    )
    job.seed(appointments)
    return job.catch_up(read_feed(spark, source_dir, "termin_changes"))


def stream_bookings_by_payer(
    spark: SparkSession, source_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Compute the count and value of new bookings per payer over a seven-day sliding window."""
    job = BookingsByPayer(
        spark,
        state_dir or create_work_folder(spark, "bookings"),
        read_table(spark, source_dir, "rezept"),
    )
    return job.catch_up(
        read_feed(spark, source_dir, "termin_changes"),
        read_feed(spark, source_dir, "rezept_changes"),
    )


def stream_billing_match(
    spark: SparkSession, source_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Match prescriptions marked as billed to the invoices created for them within 24 hours."""
    job = BillingMatch(spark, state_dir or create_work_folder(spark, "matches"))
    return job.catch_up(
        read_feed(spark, source_dir, "rezept_changes"),
        read_feed(spark, source_dir, "rechnung_changes"),
    )


def stream_dunning_alerts(
    spark: SparkSession, source_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever an invoice reaches a dunning level for the first time."""
    job = DunningAlerts(
        spark,
        state_dir or create_work_folder(spark, "alerts"),
        read_table(spark, source_dir, "rechnung"),
    )
    return job.catch_up(read_feed(spark, source_dir, "rechnung_changes"))

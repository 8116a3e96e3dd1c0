"""Care analytics queries that read from a folder of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from careledger.care import courses, identity, patients, staff
from careledger.defaults import REPORTING_DATE
from careledger.models.raw import extract_receipts
from careledger.sources.parquet import read_table, read_tables


def treatment_interruptions(spark: SparkSession, folder: str) -> DataFrame:
    """Find treatment gaps of more than 14 days within a prescription and flag whether they are excused."""
    return courses.treatment_interruptions(read_table(spark, folder, "termin"))


def receipt_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Number the visits within each prescription and flag those that exceed the prescribed count."""
    return courses.receipt_progress(*read_tables(spark, folder, "termin", "rezept"))


def approx_visit_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of the days from prescription issue to treatment."""
    return courses.visit_lag_quantiles(*read_tables(spark, folder, "rezept", "termin"))


def overlapping_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Find each patient's prescriptions with overlapping treatment periods, which payers may reject."""
    return courses.overlapping_receipts(*read_tables(spark, folder, "termin", "rezept"))


def patient_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each patient's visits into episodes of care, splitting on gaps of more than twelve weeks."""
    return patients.patient_episodes(*read_tables(spark, folder, "termin", "rezept"))


def patient_cohort_retention(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute the retention rate of each monthly cohort of new patients for every subsequent month."""
    return patients.patient_cohort_retention(
        *read_tables(spark, folder, "termin", "rezept"), as_of
    )


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct patients treated per month, per year and overall, by payer."""
    return patients.approx_distinct_patients(
        *read_tables(spark, folder, "rezept", "termin")
    )


def patient_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster prescriptions by patient identity across changes of record, surname and insurance number."""
    return identity.patient_identity_clusters(
        extract_receipts(read_table(spark, folder, "rezept"))
    )


def employee_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all employees by revenue and report their cancellation rates."""
    return staff.employee_scorecard(
        *read_tables(spark, folder, "termin", "mitarbeiter")
    )


def rolling_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling 28-day counts of visits and active prescriptions per employee and day worked."""
    return staff.rolling_workload(read_table(spark, folder, "termin"))

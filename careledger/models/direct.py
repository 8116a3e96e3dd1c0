"""Models computed directly from a folder of source tables for ad hoc queries, without persisting any layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from careledger.functions.days import FIRST_PLAUSIBLE_DAY, Period, day_number
from careledger.models import marts
from careledger.models.raw import RAW_TABLES
from careledger.models.staging import STAGING_MODELS, stg_appointments, stg_receipts
from careledger.operators.skew import salted_join
from careledger.sources.parquet import read_table


def read_staging_model(
    spark: SparkSession, source_dir: str, model_name: str
) -> DataFrame:
    """Build a staging model from its source table, applying the raw layer's pseudonymisation."""
    model = STAGING_MODELS[model_name]
    raw_table = RAW_TABLES[model.raw_table]
    return model.clean(
        raw_table.extract(read_table(spark, source_dir, raw_table.source_table))
    )


def read_receipt_fact_columns(
    spark: SparkSession, source_dir: str, predicate: str = "true"
) -> DataFrame:
    """Read the treatment fact's prescription columns, which contain no patient identifiers.

    `predicate` refers to source columns so that it can be pushed down to the Parquet scan.
    """
    return marts.select_receipt_fact_columns(
        stg_receipts(read_table(spark, source_dir, "rezept").filter(predicate))
    )


def read_appointment_fact_columns(
    spark: SparkSession, source_dir: str, period: Period | None = None
) -> DataFrame:
    """Read the treatment fact's appointment columns, optionally filtered to dates within `period`."""
    appointments = read_table(spark, source_dir, "termin")
    if period:
        # Filter on the stored day numbers: a predicate on decoded dates is not pushed down to the Parquet scan.
        start, end = map(day_number, period)
        appointments = appointments.filter(
            f"datum >= {max(start, FIRST_PLAUSIBLE_DAY)} AND datum < {end}"
        )
    return marts.select_appointment_fact_columns(stg_appointments(appointments))


def read_held_treatments(
    spark: SparkSession,
    source_dir: str,
    receipt_columns: Sequence[str] = (),
    period: Period | None = None,
) -> DataFrame:
    """Read the treatment fact rows for non-cancelled appointments, with the requested prescription columns.

    Duplicate prescriptions do not fan out the join. They are counted in the `copies` weight column instead.
    """
    receipts = (
        read_receipt_fact_columns(spark, source_dir)
        .groupBy("receipt_id", *receipt_columns)
        .agg(count("*").alias(marts.DUPLICATE_COUNT_COLUMN))
    )
    return salted_join(
        marts.held(read_appointment_fact_columns(spark, source_dir, period)),
        receipts,
        "receipt_id",
    )

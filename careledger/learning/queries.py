"""Entry points that run the machine learning queries on a folder of source tables.

An existing model at `model_path` is reused without retraining. Otherwise a model is trained and saved there.
The path defaults to a temporary folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from careledger.checkpoints import create_work_folder
from careledger.defaults import (
    CANCELLATION_SCORING_START,
    FORECAST_START,
    PAYMENT_SCORING_START,
    REPORTING_DATE,
)
from careledger.learning import (
    anomalies,
    cancellations,
    forecast,
    payments,
    reasons,
    segments,
)
from careledger.models.raw import extract_invoice_line_items
from careledger.sources.parquet import read_table, read_tables


def cancellation_risk(
    spark: SparkSession,
    folder: str,
    start: date = CANCELLATION_SCORING_START,
    as_of: date = REPORTING_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Predict cancellation risk for appointments on or after `start`, using earlier ones as training data."""
    appointments, receipts = read_tables(spark, folder, "termin", "rezept")
    return cancellations.cancellation_risk(
        appointments, receipts, start, as_of, model_path or _model_path(spark)
    )


def late_payment_risk(
    spark: SparkSession,
    folder: str,
    start: date = PAYMENT_SCORING_START,
    as_of: date = REPORTING_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Predict late payment risk for invoices due on or after `start`, using earlier ones as training data."""
    invoices = read_table(spark, folder, "rechnung")
    return payments.late_payment_risk(
        invoices, start, as_of, model_path or _model_path(spark)
    )


def appointment_forecast(
    spark: SparkSession, folder: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast each active employee's visits for the four weeks from `start`, a Monday."""
    return forecast.appointment_forecast(read_table(spark, folder, "termin"), start)


def patient_segments(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Cluster patients into five segments by appointment count, cancellation rate and recency."""
    return segments.patient_segments(
        *read_tables(spark, folder, "termin", "rezept"), as_of
    )


def billing_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Score each invoice line for price, quantity and service anomalies."""
    return anomalies.billing_anomalies(
        extract_invoice_line_items(read_table(spark, folder, "rechnzeile"))
    )


def cancellation_reason_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Classify free-text cancellation reasons and aggregate cancellations and lost value by reason group."""
    return reasons.cancellation_reason_groups(read_table(spark, folder, "termin"))


def _model_path(spark: SparkSession) -> str:
    return f"{create_work_folder(spark, 'model')}/model"

"""Queries that run each warehouse job from a folder of source tables into an empty temporary warehouse.

Use them to preview what a job would write. To persist the result, call the job with your own `Warehouse`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.checkpoints import create_work_folder
from careledger.defaults import REPORTING_DATE, RETENTION_CUT_OFF
from careledger.models.direct import read_staging_model
from careledger.models.marts import fct_receipts_to_appointments
from careledger.models.staging import STAGING_MODELS
from careledger.operators.conform import BAD_COLUMNS, parse_numbers
from careledger.plans import build, reporting, retention, sync
from careledger.reports.dashboard import REPORTING_LAG
from careledger.sources.parquet import ParquetSource
from careledger.sources.schemas import APPOINTMENTS
from careledger.storage.tables import StoredTable
from careledger.storage.warehouse import Warehouse


def sync_and_build(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from the source to the reporting layer, and list the fifteen outputs."""
    warehouse = Warehouse.temporary(spark)
    reporting_layer = reporting.ReportingLayer.temporary(spark)
    outcome = sync.sync_and_build(
        ParquetSource(spark, folder), warehouse, reporting_layer
    )
    return sync.describe_sync(warehouse, reporting_layer, outcome)


def export_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Export the treatment fact and the prescription summary, and describe the exported tables."""
    return reporting.describe_export(_export_untested_marts(spark, folder))


def refresh_dashboard(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    lag: int = REPORTING_LAG,
) -> DataFrame:
    """Write all twelve dashboard reports from a single export, and list their pages and sizes."""
    return reporting.refresh_dashboard(
        _export_untested_marts(spark, folder), as_of, lag=lag
    )


def _export_untested_marts(
    spark: SparkSession, folder: str
) -> reporting.ReportingLayer:
    """Export marts without running quality tests. The fact is built directly from the source to avoid a raw copy."""
    warehouse = Warehouse.temporary(spark)
    reporting_layer = reporting.ReportingLayer.temporary(spark)
    receipts = read_staging_model(spark, folder, "stg_receipts")
    appointments = read_staging_model(spark, folder, "stg_appointments")
    warehouse.replace_snapshot(
        reporting.FACT, fct_receipts_to_appointments(receipts, appointments)
    )
    build.build_marts(warehouse, [reporting.SUMMARY])
    reporting.export_marts(warehouse, reporting_layer)
    return reporting_layer

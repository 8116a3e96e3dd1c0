"""The reporting layer: two exported marts and the dashboard reports computed from them."""

import logging
from collections.abc import Collection, Mapping
from datetime import date
from functools import partial, reduce
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from careledger.checkpoints import create_work_folder
from careledger.defaults import AVERAGE_VALUE_SINCE
from careledger.plans.outcomes import build_outcome_table
from careledger.reports import dashboard
from careledger.session import run_concurrently
from careledger.storage import catalog
from careledger.storage.files import Folder
from careledger.storage.tables import StoredTable
from careledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

FACT = "fct_receipts_to_appointments"
SUMMARY = "dim_receipts"

# Maps each exported mart to its freshness column. The accounting fact table contains
# patient pseudonyms, so it is not exported.
EXPORTED_MARTS = {FACT: "appointment_date", SUMMARY: "last_appointment_date"}


class ReportingLayer:
    """The storage folder that serves the dashboard.

    Each mart and report has a stable catalog name, for example `careledger_reporting.dim_receipts`.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str = "careledger"):
        self.spark = spark
        self.folder = Folder(spark, folder).full_path()
        self.name = catalog.require_identifier(name)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty, uniquely named layer in the shared folder, kept for the application's lifetime."""
        return cls(
            spark,
            create_work_folder(spark, "reporting"),
            catalog.generate_namespace_prefix(),
        )

    def sql_name(self, table: str) -> str:
        """Return the qualified name for querying the current version of a mart or report with `spark.sql`."""
        return f"{self.name}_reporting.{table}"

    def mart_folder(self, name: str) -> str:
        """Return the root folder of a mart's Parquet files, for tools without catalog access.

        It may also contain earlier exports until the mart's `obsolete_locations` have been deleted.
        """
        return f"{self.folder}/marts/{name}/data"

    def publish(
        self, table: StoredTable, df: DataFrame, metadata: Mapping[str, Any]
    ) -> None:
        """Overwrite a table in this layer, register the new version in the catalog and vacuum the table."""
        table.replace(df, metadata)
        self.register(table)
        table.vacuum()

    def register(self, table: StoredTable) -> None:
        """Point a table's catalog entry at its current version."""
        name = self.sql_name(table.path.rpartition("/")[2])
        catalog.create_namespace(self.spark, name.partition(".")[0], self.folder)
        catalog.register(table, name)

    def mart(self, name: str) -> StoredTable:
        """Return an exported mart. Its `locations` is a single plain Parquet folder."""
        return StoredTable(self.spark, f"{self.folder}/marts/{name}")

    def report(self, name: str) -> StoredTable:
        """Return a stored dashboard report."""
        return StoredTable(self.spark, f"{self.folder}/reports/{name}")

    def tables(self) -> list[StoredTable]:
        """List all exported marts and stored reports."""
        report_names = Folder(self.spark, f"{self.folder}/reports").names()
        return [*map(self.mart, EXPORTED_MARTS), *map(self.report, report_names)]


def export_marts(
    warehouse: Warehouse,
    layer: ReportingLayer,
    marts: Collection[str] = EXPORTED_MARTS,
    metadata: Mapping[str, Any] | None = None,
) -> None:
    """Write a full copy of each mart to the reporting layer, overwriting the previous export."""
    metadata = {**(metadata or {}), "build": _get_mart_versions(warehouse)}

    def export_mart(name: str) -> None:
        layer.publish(layer.mart(name), warehouse.scan_table(name), metadata)
        log.info("Exported %s", name)

    for name in EXPORTED_MARTS.keys() - set(marts):
        if layer.mart(name).exists():
            layer.register(layer.mart(name))
    run_concurrently(warehouse.spark, *[partial(export_mart, name) for name in marts])


def get_up_to_date_exports(warehouse: Warehouse, layer: ReportingLayer) -> set[str]:
    """Return the names of the exports that match the current mart versions."""
    return {
        name
        for name in EXPORTED_MARTS
        if layer.mart(name).version().note.get("build") == _get_mart_versions(warehouse)
    }


def describe_export(layer: ReportingLayer) -> DataFrame:
    """Return the column, row, prescription and employee counts and the latest date of each exported mart."""

    def describe_mart(name: str, date_column: str) -> DataFrame:
        mart_df = layer.mart(name).read()
        return mart_df.select(
            lit(name).alias("mart"),
            lit(len(mart_df.columns)).alias("column_count"),
            count("*").alias("row_count"),
            count_distinct("receipt_id").alias("receipts"),
            count_distinct(dashboard.EMPLOYEE_COLUMN).alias("employees"),
            F.max(date_column).alias("latest_date"),
        )

    return reduce(
        DataFrame.union, [describe_mart(*mart) for mart in EXPORTED_MARTS.items()]
    )


def refresh_dashboard(
    layer: ReportingLayer,
    as_of: date,
    since: date = AVERAGE_VALUE_SINCE,
    lag: int = dashboard.REPORTING_LAG,
) -> DataFrame:
    """Overwrite all twelve reports and return the page and stored row count of each.

    Export versions are pinned at the start, so all reports read the same snapshot. If its files are deleted
    during the refresh, for example by a new export in the same process, the refresh fails and can be retried.
    """
    versions = {name: layer.mart(name).version() for name in EXPORTED_MARTS}
    fact_df, summary_df = (
        layer.mart(name).read(version) for name, version in versions.items()
    )
    if versions[FACT].note["build"] != versions[SUMMARY].note["build"]:
        raise RuntimeError(
            "The exported marts come from different builds. Export them again."
        )

    pages = dashboard.pages(fact_df, summary_df, as_of, since, lag)
    reports = [
        (name, page, df)
        for page, page_reports in pages.items()
        for name, df in page_reports.items()
    ]
    metadata = {"as_of": as_of.isoformat()}
    run_concurrently(
        layer.spark,
        *[
            partial(layer.publish, layer.report(name), df, metadata)
            for name, _, df in reports
        ],
    )
    stored_reports = [
        (name, page, layer.report(name).read()) for name, page, _ in reports
    ]
    return build_outcome_table(layer.spark, ["report", "page"], stored_reports)


def _get_mart_versions(warehouse: Warehouse) -> list[list[str]]:
    return [warehouse.stored(name).version().folders for name in EXPORTED_MARTS]

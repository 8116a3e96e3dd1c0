"""Purge patient records that are past their retention period."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, greatest, isnotnull, lit

from careledger.checkpoints import materialize
from careledger.functions.days import day_number, is_plausible
from careledger.models.marts import MARTS
from careledger.models.staging import STAGING_MODELS
from careledger.operators.skew import bounded_aggregate, salted_join
from careledger.plans.build import build_marts, create_staging_views
from careledger.plans.outcomes import build_outcome_table
from careledger.plans.reporting import EXPORTED_MARTS, ReportingLayer, export_marts
from careledger.session import run_concurrently
from careledger.storage.tables import StoredTable
from careledger.storage.warehouse import Warehouse, get_table_layer

PATIENT_TABLES = (
    "raw_appointments",
    "raw_receipts",
    "raw_invoices",
    "raw_invoice_line_items",
)


def find_expired_patients(
    receipts: DataFrame, appointments: DataFrame, cut_off: date
) -> DataFrame:
    """Return each `pat_adr_nr` whose latest prescription or appointment date is plausible and before `cut_off`."""
    last_visits = appointments.groupBy(col("rez_nr").alias("nr")).agg(
        F.max("datum").alias("visited")
    )
    issue_dates = bounded_aggregate(
        receipts.filter("pat_adr_nr != 0"),
        ["nr", "pat_adr_nr"],
        F.max("datum").alias("issued"),
    )
    activity_dates = salted_join(
        issue_dates, last_visits, "nr", "left", key_rows=receipts, bounded=True
    )
    last_activity = activity_dates.groupBy("pat_adr_nr").agg(
        F.max(greatest("issued", "visited")).alias("last")
    )
    return last_activity.filter(
        is_plausible("last") & (col("last") < day_number(cut_off))
    ).select("pat_adr_nr")


def purge_expired_patients(
    warehouse: Warehouse, layer: ReportingLayer, cut_off: date
) -> DataFrame:
    """Delete expired patients from the raw tables, marts and exports, and return row counts before and after.

    Appointments and invoice lines are kept if a retained patient shares their prescription number. The source
    is not modified, so purge it too or the next load will restore the patients. Table versions written by an
    earlier process are not deleted: the purge is complete once `list_stale_version_folders` returns no folders.
    """
    counts_before = materialize(_count_output_rows(warehouse, layer, "rows_before"))
    receipts = warehouse.scan_table("raw_receipts")
    expired_patients = materialize(
        find_expired_patients(
            receipts, warehouse.scan_table("raw_appointments"), cut_off
        )
    )
    receipt_patients = receipts.select("nr", "pat_adr_nr")
    flagged_df = salted_join(
        receipt_patients,
        expired_patients.withColumn("expired", lit(True)),
        "pat_adr_nr",
        "left",
        bounded=True,
    )
    receipt_expiry = flagged_df.groupBy("nr").agg(
        every(isnotnull("expired")).alias("expired")
    )
    expired_receipt_ids = materialize(receipt_expiry.filter("expired").select("nr"))

    def delete_by_key(table: str, join_key: str, keys_df: DataFrame) -> None:
        df = warehouse.scan_table(table)
        retained_df = salted_join(
            df, keys_df.toDF(join_key), join_key, "left_anti", bounded=True
        )
        warehouse.replace_snapshot(table, retained_df.selectExpr(*df.columns))

    run_concurrently(
        warehouse.spark,
        partial(delete_by_key, "raw_appointments", "rez_nr", expired_receipt_ids),
        partial(delete_by_key, "raw_invoice_line_items", "rez_nr", expired_receipt_ids),
        partial(delete_by_key, "raw_invoices", "emp_nr", expired_patients),
    )
    # Delete prescriptions last: retrying an interrupted purge needs them to identify the expired patients.
    delete_by_key("raw_receipts", "pat_adr_nr", expired_patients)
    publish_untested(warehouse, layer)
    return counts_before.join(
        _count_output_rows(warehouse, layer, "rows_after"), ["layer", "table_name"]
    )


def publish_untested(warehouse: Warehouse, layer: ReportingLayer) -> None:
    """Rebuild and export the marts, bypassing the data tests because a skipped mart would retain purged patients."""
    create_staging_views(
        warehouse,
        [
            name
            for name, model in STAGING_MODELS.items()
            if model.raw_table in PATIENT_TABLES
        ],
    )
    build_marts(warehouse, MARTS)
    export_marts(warehouse, layer)


def list_stale_version_folders(
    warehouse: Warehouse, layer: ReportingLayer
) -> list[str]:
    """List the folders of earlier table versions, which may still contain purged patients."""
    return [
        location
        for _, _, table in _list_output_tables(warehouse, layer)
        for location in table.obsolete_locations()
    ]


def _list_output_tables(
    warehouse: Warehouse, layer: ReportingLayer
) -> list[tuple[str, str, StoredTable]]:
    warehouse_tables = [
        (get_table_layer(name), name, warehouse.stored(name))
        for name in (*PATIENT_TABLES, *MARTS)
    ]
    return warehouse_tables + [
        ("export", name, layer.mart(name)) for name in EXPORTED_MARTS
    ]


def _count_output_rows(
    warehouse: Warehouse, layer: ReportingLayer, count_column: str
) -> DataFrame:
    entries = [
        (layer_name, name, table.read())
        for layer_name, name, table in _list_output_tables(warehouse, layer)
    ]
    return build_outcome_table(
        warehouse.spark, ["layer", "table_name"], entries
    ).withColumnRenamed("row_count", count_column)

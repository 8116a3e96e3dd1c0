"""Test that full table sorts process a bounded number of rows per task, regardless of compression ratio."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from careledger import registry
from careledger.changes.log import apply_changes, get_unchanged_rows
from careledger.operators import skew
from careledger.operators.lookups import filter_by_keys
from careledger.plans import retention
from careledger.plans.reporting import FACT
from careledger.quality.rules import Rule, check_unique, quality_report
from careledger.storage.tables import StoredTable
from careledger.storage.upserts import UpsertTable
from tests.oracle import assert_matches_sql
from tests.tables import day, collect_row_counts, write_tables
from tests.task_sizes import MAX_ROWS_PER_TASK, ROWS_PER_TASK, make_skewed_tables

QUERIES = registry.queries()
SQL = registry.get_reference_sql()


def test_bounded_join_salts_more_hot_keys_than_shuffle_partitions(
    spark, largest_file, tmp_path
):
    details_df = spark.range(0, 24_000, 1, 4).selectExpr("id % 24 AS key", "id")
    headers_df = spark.range(30).selectExpr("id AS key")
    joined_df = skew.salted_join(
        headers_df, details_df, "key", "left", right_repeats=True, bounded=True
    )
    stored_df = StoredTable(spark, tmp_path / "joined").overwrite(joined_df)
    assert collect_row_counts(stored_df) == collect_row_counts(
        headers_df.join(details_df, "key", "left")
    )
    assert 0 < largest_file["joined"] < 1000


def test_snapshot_load_bounds_task_size_with_null_and_duplicate_keys(
    spark, largest_file, tmp_path
):
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id END AS key"
    snapshot_df = spark.range(0, 3000, 1, 1).selectExpr(key_expr, "id")
    table = UpsertTable(spark, tmp_path / "table", "key")
    table.load(snapshot_df)
    assert collect_row_counts(table.read().select("key", "id")) == collect_row_counts(
        snapshot_df
    )
    assert 0 < largest_file["table"] <= MAX_ROWS_PER_TASK


def test_appointment_upsert_bounds_task_size(
    spark, busy_practice, largest_file, tmp_path
):
    merged_df = StoredTable(spark, tmp_path / "merged").overwrite(
        QUERIES["upsert_appointments"](spark, busy_practice)
    )
    assert_matches_sql(merged_df, SQL["upsert_appointments"], busy_practice)
    assert all(
        0 < largest_file[table] <= MAX_ROWS_PER_TASK
        for table in ("appointments", "merged")
    )


def test_incremental_fact_refresh_bounds_task_size(
    spark, busy_practice, largest_file, tmp_path
):
    fact_df = QUERIES["incremental_fact_refresh"](
        spark, busy_practice, f"{tmp_path}/fact"
    )
    refreshed_df = StoredTable(spark, tmp_path / "refreshed").overwrite(fact_df)
    assert_matches_sql(refreshed_df, SQL["incremental_fact_refresh"], busy_practice)
    assert all(
        0 < largest_file[table] <= MAX_ROWS_PER_TASK for table in ("fact", "refreshed")
    )


def test_filter_by_keys_bounds_task_size_with_many_keys(spark, largest_file, tmp_path):
    keys_df = spark.range(0, 3000, 2)
    matched_df = StoredTable(spark, tmp_path / "found").overwrite(
        filter_by_keys(spark.range(3000), keys_df, "id")
    )
    assert collect_row_counts(matched_df) == collect_row_counts(keys_df)
    assert 0 < largest_file["found"] <= MAX_ROWS_PER_TASK


def test_get_unchanged_rows_bounds_task_size(spark, largest_file, tmp_path):
    snapshot_df = spark.range(0, 3000, 1, 1).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "id"
    )
    changes_df = spark.range(50).selectExpr("id AS key")
    result_df = StoredTable(spark, tmp_path / "unchanged").overwrite(
        get_unchanged_rows(snapshot_df, changes_df, "key")
    )
    assert collect_row_counts(result_df) == collect_row_counts(
        snapshot_df.filter("key IS NULL OR key >= 50")
    )
    assert 0 < largest_file["unchanged"] <= MAX_ROWS_PER_TASK


def test_export_fact_build_bounds_task_size(spark, busy_practice, largest_file):
    QUERIES["export_marts"](spark, busy_practice)
    assert 0 < largest_file[FACT] <= MAX_ROWS_PER_TASK


def test_dashboard_fact_build_bounds_task_size(spark, busy_practice, largest_file):
    QUERIES["refresh_dashboard"](spark, busy_practice)
    assert 0 < largest_file[FACT] <= MAX_ROWS_PER_TASK


def test_sync_bounds_task_size_for_both_fact_tables(spark, busy_practice, largest_file):
    QUERIES["sync_and_build"](spark, busy_practice)
    assert all(
        0 < largest_file[table] <= MAX_ROWS_PER_TASK
        for table in (FACT, "fct_accounting_documents")
    )


def test_quality_checks_count_null_hot_and_duplicate_keys_exactly_with_bounded_task_size(
    spark, keys_per_task
):
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id % 2994 END AS key"
    df = spark.range(0, 3000, 1, 1).selectExpr(key_expr)
    assert sorted(map(tuple, check_unique(df, "key").collect())) == [
        (2, 2),
        (5, 2),
        (7, 1000),
    ]
    report_df = quality_report(
        {"visits": df},
        [Rule("visits", "key", "unique"), Rule("visits", "key", "not_null")],
    )
    assert {row.rule: row.failures for row in report_df.collect()} == {
        "unique": 3,
        "not_null": 1000,
    }
    assert 0 < max(keys_per_task) <= MAX_ROWS_PER_TASK


def test_export_bounds_task_size_with_duplicate_prescription_key(
    spark, largest_file, thin_sample, tmp_path
):
    tables = make_skewed_tables()
    tables["rezept"] += [{"nr": 1, "pat_adr_nr": 1}] * 7
    source_dir = write_tables(tmp_path, **tables)
    assert_matches_sql(
        QUERIES["export_marts"](spark, source_dir), SQL["export_marts"], source_dir
    )
    assert 0 < largest_file[FACT] <= MAX_ROWS_PER_TASK


def test_dashboard_spreads_walk_ins_evenly_across_tasks(spark, largest_file, tmp_path):
    tables = make_skewed_tables()
    tables["termin"] += [
        {**tables["termin"][0], "nr": nr, "rez_nr": 1} for nr in range(3001, 12_001)
    ]
    source_dir = write_tables(tmp_path, **tables)
    assert_matches_sql(
        QUERIES["refresh_dashboard"](spark, source_dir),
        SQL["refresh_dashboard"],
        source_dir,
    )
    assert 0 < largest_file[FACT] <= 2 * ROWS_PER_TASK


def test_find_expired_patients_bounds_task_size(spark, as_if_large, monkeypatch):
    rows_per_task = []

    def join_and_record_sizes(*args, **kwargs):
        joined_df = skew.salted_join(*args, **kwargs)
        rows_per_task.extend(
            Counter(
                row[0] for row in joined_df.select(spark_partition_id(), "*").collect()
            ).values()
        )
        return joined_df

    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(retention, "salted_join", join_and_record_sizes)
    receipts_df = spark.range(3000).selectExpr(
        "id AS nr", "id % 1500 AS pat_adr_nr", f"{day('2021-03-01')} AS datum"
    )
    visits_df = spark.range(0, 1500, 2).selectExpr(
        "id AS rez_nr", f"{day('2024-08-01')} AS datum"
    )
    expired_df = retention.find_expired_patients(
        receipts_df, visits_df, date(2022, 1, 1)
    )
    assert sorted(row.pat_adr_nr for row in expired_df.collect()) == list(
        range(1, 1500, 2)
    )
    assert 0 < max(rows_per_task) <= MAX_ROWS_PER_TASK


def test_apply_changes_bounds_task_size_for_large_log_with_null_and_hot_keys(
    spark, largest_file, tmp_path
):
    key_expr = "CASE WHEN id < 3000 THEN id WHEN id < 4000 THEN 7 END AS key"
    changes_df = spark.range(4500).selectExpr(
        key_expr, "id AS change_id", "IF(id % 10 = 0, 'D', 'U') AS op", "id AS value"
    )
    snapshot_df = spark.range(3010).selectExpr("id AS key", "-1L AS value")
    result_df = StoredTable(spark, tmp_path / "applied").overwrite(
        apply_changes(snapshot_df, changes_df.union(changes_df), "key")
    )
    expected = (
        {key: key for key in range(3000) if key % 10}
        | {7: 3999}
        | dict.fromkeys(range(3000, 3010), -1)
    )
    assert collect_row_counts(result_df) == Counter(expected.items())
    assert 0 < largest_file["applied"] <= MAX_ROWS_PER_TASK

"""Test that skew handling spreads hot keys across partitions without changing the results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lead,
    lit,
    rank,
    spark_partition_id,
    when,
)

from careledger.care.courses import overlapping_receipts
from careledger.models.marts import fct_accounting_documents
from careledger.models.raw import extract_invoice_line_items
from careledger.models.staging import stg_invoice_line_items, stg_invoices
from careledger.operators import skew
from careledger.operators.ordered import ScanSpec, rank_descending, scan_in_order
from careledger.operators.skew import SAMPLE_FRACTION, detect_hot_keys, salted_join
from careledger.sources.schemas import SCHEMAS
from careledger.streaming.billing import find_new_matches
from tests.conftest import BROADCAST_THRESHOLD_KEY
from tests.tables import collect_row_counts

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def left(spark):
    """Left join input with hot keys 1 (matched), 999 (unmatched) and null."""
    key_expr = "CASE id % 5 WHEN 0 THEN 1 WHEN 1 THEN 999 WHEN 2 THEN NULL ELSE id % 97 END AS key"
    return spark.range(0, 1000, 1, 8).selectExpr(key_expr, "id % 7 AS a")


@pytest.fixture
def right(spark):
    """Right join input with hot keys 1 and 2 (matched), 888 (unmatched) and null."""
    key_expr = "CASE id % 6 WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN 888 WHEN 3 THEN NULL ELSE id % 61 + 50 END AS key"
    return spark.range(0, 240, 1, 8).selectExpr(key_expr, "id % 3 AS b")


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def max_partition_share(df):
    partition_sizes = (
        df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .to_pandas()
        .value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_hot_keys_on_both_sides(left, right, how):
    assert collect_row_counts(
        salted_join(left, right, "key", how, right_repeats=True)
    ) == collect_row_counts(left.join(right, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_with_hot_keys_on_the_left(left, right, how):
    assert len(detect_hot_keys(left, ["key"])) == 3
    assert collect_row_counts(
        salted_join(left, right, "key", how)
    ) == collect_row_counts(left.join(right, "key", how))


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_join_handles_mismatched_key_types_with_and_without_broadcast(
    spark, left, right, broadcast_limit
):
    spark.conf.set(BROADCAST_THRESHOLD_KEY, broadcast_limit)
    int_key_df = right.withColumn("key", col("key").cast("int"))
    assert collect_row_counts(
        salted_join(left, int_key_df, "key")
    ) == collect_row_counts(left.join(right, "key"))


def test_more_partitions_allow_more_hot_keys(spark, fixed_partitions):
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert (
        len(
            detect_hot_keys(
                spark.range(0, 15_000, 1, 1).selectExpr("id % 1500 AS key"), ["key"]
            )
        )
        == 1500
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize("job", ["overlaps", "accounting", "billing_match"])
def test_join_fanout_from_adjacent_rows_is_balanced_with_default_settings(
    spark, fixed_partitions, monkeypatch, job, broadcast_limit
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", SAMPLE_FRACTION)
    spark.conf.set(BROADCAST_THRESHOLD_KEY, broadcast_limit)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")

    def make_skewed_df(table_name: str, *exprs: str):
        """Build 100,000 rows, the first 1,000 of which share the same `key`."""
        base_df = spark.range(1, 100_001, 1, 8).selectExpr(
            "id AS n", "IF(id <= 1000, 1, id) AS key"
        )
        projected_df = base_df.selectExpr(*exprs)
        return projected_df.to(SCHEMAS[table_name]) if table_name else projected_df

    if job == "overlaps":
        appointments_df = make_skewed_df(
            "termin", "n AS nr", "n AS rez_nr", "81000 AS datum", "0 AS ausgefallen"
        )
        joined_df = overlapping_receipts(
            appointments_df, make_skewed_df("rezept", "n AS nr", "key AS pat_adr_nr")
        )
    elif job == "accounting":
        lines_df = extract_invoice_line_items(
            make_skewed_df("rechnzeile", "n AS nr", "string(key) AS rec_nummer")
        )
        invoices_df = make_skewed_df("rechnung", "n AS id", "string(key) AS nummer")
        joined_df = fct_accounting_documents(
            stg_invoices(invoices_df), stg_invoice_line_items(lines_df)
        )
    else:
        exprs = (
            "n AS change_id",
            "n AS id",
            "n AS micros",
            "true AS is_new",
            "string(key) AS invoice_number",
        )
        joined_df = find_new_matches(
            make_skewed_df("", "explode(array(true, false)) AS is_invoice", *exprs)
        )
    assert max_partition_share(joined_df) < 0.15


def test_join_and_ordered_scan_spread_hot_key_across_partitions(
    spark, fixed_partitions
):
    details_df = spark.range(0, 30_000, 1, 32).selectExpr(
        "IF(id % 3 = 0, 1, id) AS key", "id"
    )
    headers_df = spark.range(30_000).selectExpr("id AS key")
    assert max_partition_share(headers_df.join(details_df, "key", "left")) > 0.25
    assert (
        max_partition_share(
            salted_join(headers_df, details_df, "key", "left", right_repeats=True)
        )
        < 0.1
    )

    scanned_df = scan_in_order(
        details_df, ["key"], ScanSpec(["id"], sums={"n": lit(1)})
    )
    assert max_partition_share(scanned_df) < 0.1


def test_join_spreads_rare_high_fanout_key_across_partitions(spark, fixed_partitions):
    df = spark.range(0, 30_000, 1, 32).selectExpr(
        "IF(id % 100 = 0, '', string(id)) AS key"
    )
    assert not detect_hot_keys(df, ["key"])
    joined_df = salted_join(df, df, "key", "left", right_repeats=True)
    assert joined_df.count() == 300 * 300 + 29_700
    assert max_partition_share(joined_df) < 0.15


def test_ordered_scan_numbers_duplicate_rows_across_partitions(spark, fixed_partitions):
    duplicates_df = spark.range(0, 3200, 1, 32).selectExpr("1 AS key", "7 AS position")
    numbered_df = scan_in_order(
        duplicates_df, ["key"], ScanSpec(["position"], sums={"n": lit(1)})
    )
    assert max_partition_share(numbered_df) < 0.2
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 3201))


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scan_matches_window_functions(spark, keys):
    df = spark.range(600).selectExpr(
        "IF(id % 2 = 0, nullif(id % 4, 0), id % 50) AS key",
        "id",
        "id % 11 - 5 AS value",
    )
    value = col("value")
    sparse = when(col("id") % 200 == 198, value)
    result_df = scan_in_order(
        df,
        keys,
        ScanSpec(
            ["id"], {"sum": value, "rare": sparse}, {"lag": value}, {"lead": value}
        ),
    )
    window = Window.partitionBy(*keys).orderBy("id")
    expected_columns = [
        expr.over(window)
        for expr in (F.sum(value), F.sum(sparse), lag(value), lead(value))
    ]
    assert collect_row_counts(result_df) == collect_row_counts(
        df.select("*", *expected_columns)
    )


def test_rank_descending_matches_window_rank(spark):
    df = spark.range(900).selectExpr(
        "id", "CAST(IF(id % 3 = 0, 0, (id % 200 - 50) * id) / 7 AS DECIMAL(20, 4)) AS v"
    )
    expected_df = df.withColumn("rank", rank().over(Window.orderBy(desc("v"))))
    assert collect_row_counts(rank_descending(df, "v", "rank")) == collect_row_counts(
        expected_df
    )

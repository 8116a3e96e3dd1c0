"""Tests for the built-in corpus queries: parity with reference SQL, empty inputs and physical plans."""

import re

import duckdb
import pyarrow.parquet as pq
import pytest

from careledger.llm import queries

NATIVE_QUERIES = (
    queries.exact_duplicates,
    queries.shard_manifest,
    queries.personal_data,
)
NON_NATIVE_QUERIES = (
    queries.near_duplicates,
    queries.packed_pieces,
    queries.url_verdicts,
    queries.bpe_round_trip,
    queries.quality_scores,
)
TABLES = ("documents", "labels", "pages")


def run_reference_sql(sql: str, data_dir) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(connection.sql(sql).fetchall())


def test_exact_duplicates_match_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert sorted(
        queries.exact_duplicates(spark, data_dir).collect()
    ) == run_reference_sql(queries.EXACT_DUPLICATES_SQL, data_dir)


def test_url_rules_match_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.1")
    verdicts = sorted(queries.url_verdicts(spark, data_dir).collect())
    assert [
        (*row[:4], row.rule and row.verdict) for row in verdicts
    ] == run_reference_sql(queries.URL_RULE_VERDICTS_SQL, data_dir)
    assert {
        row.verdict for row in verdicts if not row.rule and "casino" in row.host
    } == {"block"}


@pytest.mark.parametrize("query", NATIVE_QUERIES + NON_NATIVE_QUERIES)
def test_returns_no_rows_for_empty_tables(spark, samples, tmp_path, query):
    for table in TABLES:
        schema = pq.read_schema(samples / "sf0.001" / f"{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_query_plans_have_no_python_operators_or_cross_joins(
    spark, samples, query
):
    plan = (
        query(spark, str(samples / "sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.findall("Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plan)

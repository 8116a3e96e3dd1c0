import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from careledger.quality import queries
from careledger.quality.rules import Rule, quality_report
from careledger.sources.schemas import SNAPSHOT_SCHEMAS
from tests.tables import write_tables


def test_rule_status_depends_on_severity_and_tolerance(spark):
    keys_df = spark.createDataFrame(
        [(1,), (1,), (1,), (2,), (None,), (None,)], "id long"
    )
    rules = [
        Rule("m", "id", "unique"),
        Rule("m", "id", "unique", severity="warn"),
        Rule("m", "id", "not_null", tolerated=2),
        Rule("m", "id", "not_null", tolerated=1),
        Rule("sound", "id", "unique"),
    ]
    report = quality_report({"m": keys_df, "sound": spark.range(3)}, rules).collect()
    results = [(row.failures, row.status) for row in report]
    assert results == [
        (1, "error"),
        (1, "warn"),
        (2, "warn"),
        (2, "error"),
        (0, "pass"),
    ]


def test_rows_without_key_include_staging_columns(spark, tmp_path):
    source_dir = write_tables(
        tmp_path,
        mitarbeiter=[{"nr": 0, "kurzname": "AA"}, {"nr": None, "kurzname": "BB"}],
    )
    assert [
        row.employee_short
        for row in queries.rows_without_key(
            spark, source_dir, "stg_employees"
        ).collect()
    ] == ["BB"]


@pytest.mark.parametrize("tables", ["messy", "empty", "sf0.1"])
def test_column_profile_matches_exact_counts(spark, samples, request, tables):
    source_dir = (
        samples / tables if tables.startswith("sf") else request.getfixturevalue(tables)
    )
    profile = {
        tuple(row[:2]): row
        for row in queries.column_profile(spark, str(source_dir)).collect()
    }
    assert len(profile) == 263

    for table_name in SNAPSHOT_SCHEMAS:
        arrow_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        for column_name, values in zip(
            arrow_table.column_names, arrow_table.columns, strict=True
        ):
            is_string = values.type == "string"
            empty_or_zero_count = pc.sum(
                pc.equal(values, "" if is_string else 0), min_count=0
            ).as_py()
            max_length = pc.max(pc.utf8_length(values)).as_py() if is_string else None
            distinct_count = pc.count_distinct(values).as_py()
            stats = profile[table_name, column_name]
            assert stats[2:6] == (
                len(values),
                values.null_count,
                empty_or_zero_count,
                max_length,
            ), column_name
            assert stats.distinct_estimate == pytest.approx(
                distinct_count, rel=0.05
            ), column_name

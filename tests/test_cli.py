from careledger import cli, registry
from tests import practice
from tests.tables import deliver, collect_row_counts, write_tables


def test_jobs_run_individually_and_report_skipped_marts(spark, tmp_path, capsys):
    source_dir = write_tables(tmp_path / "source", **practice.TABLES)
    source = f"--source={source_dir}"
    warehouse = f"--warehouse={tmp_path}/w"
    reporting = f"--reporting={tmp_path}/r"
    for command in (
        ["extract", source, warehouse],
        ["build", warehouse],
        ["export", warehouse, reporting],
        ["dashboard", reporting, "--as-of=2024-06-15"],
        ["purge", warehouse, reporting, "--cut-off=2020-01-01"],
    ):
        assert cli.main(command) == cli.SUCCESS
    assert "top_receipts_without_invoice" in capsys.readouterr().out

    deliver(source_dir, "rezept", [{"nr": None}])
    assert cli.main(["sync", source, warehouse, reporting]) == cli.MARTS_SKIPPED


def test_missing_source_returns_dedicated_exit_code(spark, tmp_path):
    options = [
        f"--source={tmp_path}",
        f"--warehouse={tmp_path}/w",
        f"--reporting={tmp_path}/r",
    ]
    assert cli.main(["sync", *options]) == cli.SOURCE_UNUSABLE


def test_obsolete_directories_are_listed_but_not_deleted(spark, tmp_path, capsys):
    obsolete_dir = (
        tmp_path / "w" / "raw" / "raw_receipts" / "data" / "from-an-earlier-job"
    )
    obsolete_dir.mkdir(parents=True)
    cli.main(["obsolete", f"--warehouse={tmp_path}/w", f"--reporting={tmp_path}/r"])
    assert capsys.readouterr().out.strip().endswith(str(obsolete_dir))
    assert obsolete_dir.exists()


def test_query_accepts_parameters_and_writes_result(spark, tmp_path):
    source_dir = write_tables(tmp_path / "source", **practice.TABLES)
    options = [
        f"--source={source_dir}",
        "--as-of=2024-06-15",
        f"--output={tmp_path}/result",
    ]
    assert cli.main(["query", "appointments_month_to_date", *options]) == cli.SUCCESS
    assert collect_row_counts(spark.read.parquet(f"{tmp_path}/result")) == {(3, 2.0): 1}
    options = [
        f"--source={source_dir}",
        "--as-of=2024-04-15",
        "--lag=0",
        f"--output={tmp_path}/running",
    ]
    assert cli.main(["query", "appointments_month_to_date", *options]) == cli.SUCCESS
    assert collect_row_counts(spark.read.parquet(f"{tmp_path}/running")) == {
        (3, 2.0): 1
    }


def test_diff_compares_two_snapshots(spark, tmp_path):
    old = write_tables(
        tmp_path / "old", rechnung=[{"id": 1, "zustand": "O"}, {"id": 2}]
    )
    new = write_tables(
        tmp_path / "new", rechnung=[{"id": 1, "zustand": "B"}, {"id": 2}, {"id": 3}]
    )
    assert (
        cli.main(
            [
                "diff",
                "--table=rechnung",
                f"--old={old}",
                f"--new={new}",
                f"--output={tmp_path}/diff",
            ]
        )
        == 0
    )
    assert sorted(collect_row_counts(spark.read.parquet(f"{tmp_path}/diff"))) == [
        (1, "edited", "zustand"),
        (3, "added", None),
    ]


def test_list_prints_all_registered_queries(capsys):
    cli.main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(registry.queries())

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from careledger import checkpoints
from careledger.operators.lookups import filter_by_keys, build_key_range_predicate
from careledger.storage.files import Folder, Journal
from careledger.storage.tables import StoredTable
from careledger.storage.upserts import UpsertTable
from tests.tables import collect_row_counts


def ids(df):
    return sorted(row.id for row in df.collect())


def test_reading_an_unpublished_table_fails(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.write_unpublished(spark.range(3))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_and_append_are_visible_to_new_readers(spark, tmp_path):
    StoredTable(spark, tmp_path).replace(spark.range(5, 9))
    old_snapshot_df = StoredTable(spark, tmp_path).read()
    StoredTable(spark, tmp_path).replace(spark.range(2))
    StoredTable(spark, tmp_path).append(spark.range(2, 3), {"batch": 7})

    table = StoredTable(spark, tmp_path)
    assert (ids(table.read()), table.version().note) == ([0, 1, 2], {"batch": 7})
    assert ids(old_snapshot_df) == [5, 6, 7, 8]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(1))
    with pytest.raises(TypeError):
        table.append(spark.range(1).selectExpr("CAST(id AS STRING) AS id"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 100, 1, 4).selectExpr(
                "IF(id = 99, raise_error('stop'), id) AS id"
            )
        )
    assert ids(table.read()) == [0, 1]


def test_vacuum_removes_only_files_written_by_current_process(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(1))
    table.write_unpublished(spark.range(2))
    table.replace(spark.range(3))
    other_job_dir = tmp_path / "data" / "from-another-job"
    other_job_dir.mkdir()

    assert len(table.obsolete_locations()) == 3
    table.vacuum()
    assert [Path(location).name for location in table.obsolete_locations()] == [
        other_job_dir.name
    ]
    assert ids(table.read()) == [0, 1, 2]


def test_discard_rejects_unowned_directory(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(KeyError):
        Folder(spark, tmp_path).discard("theirs")
    assert (tmp_path / "theirs").exists()


def test_journal_finds_latest_entry_and_rejects_conflicting_write(spark, tmp_path):
    journal = Journal(Folder(spark, tmp_path))
    for sequence_number in range(1, 12):
        assert journal.last_number() == sequence_number - 1
        journal.write(sequence_number, {"number": sequence_number})
    with pytest.raises(FileExistsError):
        journal.write(11, {})
    assert journal.read(11) == {"number": 11}


@pytest.mark.parametrize("compact_after", [1, 2, 24])
def test_upsert_ignores_stale_and_duplicate_changes(spark, tmp_path, compact_after):
    def make_batch(*rows):
        return spark.createDataFrame(
            rows, "id long, text string, revision long, deleted boolean"
        )

    table = UpsertTable(spark, tmp_path, "id", compact_after=compact_after)
    table.load(
        make_batch(
            *[(key, "old", None, False) for key in (1, 1, 2, 3, 3, None)]
        ).select("id", "text")
    )
    latest_df = make_batch(
        (1, "new", 5, False), (2, "gone", 6, True), (9, "unknown", 7, True)
    )
    for batch_df in (
        latest_df,
        make_batch(
            (1, "late", 3, False), (2, "late", 4, False), (4, "added", 1, False)
        ),
        latest_df,
    ):
        table.merge(batch_df)

    expected = {
        (1, "new", 5): 1,
        (3, "old", None): 2,
        (4, "added", 1): 1,
        (None, "old", None): 1,
    }
    assert collect_row_counts(table.read()) == expected
    assert ids(table.read(spark.range(2, 5))) == [3, 3, 4]
    assert len(table.storage.locations()) <= compact_after


def test_delta_compaction_does_not_rewrite_large_base(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, "id", compact_after=3)
    table.load(spark.range(50_000))
    (base_location,) = table.storage.locations()
    for i in range(5):
        table.merge(spark.sql(f"SELECT {i}L AS id, {i}L AS revision, true AS deleted"))
        assert (
            table.storage.locations()[0] == base_location
            and len(table.storage.locations()) <= 3
        )
    assert ids(table.read().filter("id < 7")) == [5, 6]


def test_key_lookup_scan_size_is_independent_of_table_size(
    spark, tmp_path, as_if_large
):
    keys_df = spark.createDataFrame([(-3,), (5,), (None,), (90_000,)], "id long")

    def count_scanned_rows(end_id: int) -> int:
        stored_df = StoredTable(spark, tmp_path / str(end_id)).overwrite(
            spark.range(-10, end_id, numPartitions=1)
        )
        assert ids(filter_by_keys(stored_df, keys_df, "id")) == [-3, 5, 90_000]
        pruned_df = stored_df.filter(build_key_range_predicate(keys_df, "id"))
        pruned_df.collect()
        return (
            pruned_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
            .apply("numOutputRows")
            .value()
        )

    assert count_scanned_rows(200_000) == count_scanned_rows(2_000_000) < 50_000


def test_materialize_writes_to_checkpoint_dir(spark):
    files = checkpoints.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(checkpoints.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_temporary_checkpoint_is_deleted_on_exit(spark):
    with checkpoints.briefly_materialized(spark, spark.range(3)) as df:
        temp_dir = Path(df.inputFiles()[0].removeprefix("file:")).parent
        assert ids(df) == [0, 1, 2]
    assert not temp_dir.exists()


def test_cluster_requires_checkpoint_dir():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=checkpoints.CHECKPOINT_SETTING):
        checkpoints.create_work_folder(yarn_session, "rows")

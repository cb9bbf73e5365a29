"""Tests for table crash recovery, exports and the shared scratch directory."""

import datetime as dt
import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from hazemill.errors import TableNotReady
from hazemill.storage import exports, scratch
from hazemill.storage.files import Location
from hazemill.storage.tables import Table, partition_names
from tests.faults import stopping

DAYS = [dt.date(2025, 11, day) for day in (1, 2, 3)]


def create_dated_df(spark, *rows):
    return spark.createDataFrame(list(rows), "date date, n long")


def collect_sorted_numbers(df) -> list[int]:
    return sorted(row.n for row in df.collect())


def to_local_path(location) -> Path:
    return Path(str(location).removeprefix("file:"))


@pytest.fixture
def table(spark, warehouse) -> Table:
    table = warehouse.table("numbers", "date")
    table.replace(create_dated_df(spark, *zip([*DAYS, None], [1, 2, 3, 4])))
    return table


def modify_partitions(table: Table) -> None:
    """Multiply ``n`` by ten in the day 1 and null partitions, empty day 2 and leave day 3 as is."""
    days = [DAYS[0], DAYS[1], None]
    table.rewrite(
        table.read(days).filter("n != 2").selectExpr("date", "n * 10 as n"),
        days,
        batch=7,
    )


def test_rewrite_writes_only_target_partitions_once(table, warehouse):
    files_before = set(to_local_path(table.folder).rglob("*.parquet"))
    version = table.version()
    modify_partitions(table)
    assert (collect_sorted_numbers(table.read()), table.last_batch()) == (
        [3, 10, 40],
        7,
    )
    files_after = set(to_local_path(warehouse.root).rglob("*.parquet"))
    assert files_before < files_after and len(files_after - files_before) == 2
    assert set(table.changed_since(version)) == partition_names([*DAYS[:2], None])
    assert table.changed_since(version - 1) is None


def test_crash_before_journal_commit_keeps_old_version(table):
    with stopping(Location, "write_json"):
        modify_partitions(table)
    assert (collect_sorted_numbers(table.read()), table.last_batch()) == (
        [1, 2, 3, 4],
        -1,
    )


def test_crash_after_journal_commit_keeps_new_version(spark, table):
    with stopping(Location, "write_json", after=True):
        modify_partitions(table)
    # Corrupt a superseded file to simulate what a crashed writer might leave behind.
    for file in (to_local_path(table.folder) / f"date={DAYS[0]}/stored_in=0").glob(
        "part-*"
    ):
        file.write_bytes(b"torn")
    assert (collect_sorted_numbers(table.read()), table.last_batch()) == (
        [3, 10, 40],
        7,
    )
    assert collect_sorted_numbers(table.read(DAYS[:2])) == [10]
    table.rewrite(table.read(DAYS).selectExpr("date", "n + 1 as n"), DAYS)
    assert collect_sorted_numbers(spark.read.parquet(*table.folders())) == [4, 11, 40]


def test_staged_rewrite_is_atomic_and_excludes_abandoned_staged_rows(spark, table):
    table.stage(table.read().selectExpr("date", "-n as n", "n % 2 = 1 as held"), "held")
    held_df, staged = table.stage(
        table.read().selectExpr("*", "n % 2 = 0 as held"), "held"
    )
    assert (collect_sorted_numbers(held_df), collect_sorted_numbers(table.read())) == (
        [2, 4],
        [1, 2, 3, 4],
    )
    updates_df = held_df.selectExpr("date", "n * 10 as n").union(
        create_dated_df(spark, (DAYS[0], 5))
    )
    with pytest.raises(ValueError, match="unasked"):
        table.rewrite_staged(staged, updates_df, DAYS)
    table.rewrite_staged(staged, updates_df, [*DAYS, None], batch=7)
    assert (collect_sorted_numbers(table.read()), table.last_batch()) == (
        [1, 3, 5, 20, 40],
        7,
    )


def test_journal_recovers_from_crash_during_rename(spark, tmp_path):
    journal = Location(spark, str(tmp_path / "state.json"))
    draft_path = tmp_path / "state.json.draft"
    draft_path.write_text('{"batch"')
    assert journal.read_json() == {}
    draft_path.write_text('{"batch": 1}')
    assert journal.read_json() == {"batch": 1}
    journal.write_json({"batch": 2})
    draft_path.write_text('{"batch": 3}')
    assert journal.read_json() == {"batch": 2}


def test_rewrite_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="unasked"):
        table.rewrite(create_dated_df(spark, (DAYS[1], 9)), [DAYS[0]])
    assert collect_sorted_numbers(table.read()) == [1, 2, 3, 4]


@pytest.mark.parametrize("key", ["date", None])
def test_failed_replace_keeps_old_version(spark, warehouse, key):
    table = warehouse.table("numbers", key)
    table.replace(create_dated_df(spark, (DAYS[0], 1)))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            create_dated_df(spark, (DAYS[0], 8)).filter(
                "assert_true(n < 0, 'made to fail') is null"
            )
        )
    with stopping(Location, "write_json"):
        table.replace(create_dated_df(spark, (DAYS[0], 9)))
    assert collect_sorted_numbers(table.read()) == [1]


def test_partially_created_table_raises_on_read_and_create(spark, warehouse):
    table = warehouse.table("numbers")
    with stopping(Location, "write_json"):
        table.replace(create_dated_df(spark, (DAYS[0], 9)))
    with pytest.raises(TableNotReady):
        table.read()
    with pytest.raises(TableNotReady):
        table.create_if_absent(create_dated_df(spark).schema)


def test_append_is_idempotent_per_writer_and_compacts_inactive_partitions(
    spark, table, monkeypatch
):
    monkeypatch.setattr("hazemill.storage.tables._MAX_SLOTS", 2)
    for writer_id, batch_id, n in ("a", 0, 5), ("a", 0, 5), ("b", 0, 6):
        table.append(create_dated_df(spark, (DAYS[0], n)), batch_id, writer_id)
    assert len(table.folders(DAYS[:1])) == 3
    table.append(create_dated_df(spark, (DAYS[1], 7)), 1, "a")
    assert len(table.folders(DAYS[:1])) == 1
    assert collect_sorted_numbers(table.read()) == [1, 2, 3, 4, 5, 6, 7]


def test_replace_drops_old_partitions_despite_dynamic_overwrite_mode(
    spark, table, configure, tmp_path
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    export_dir = str(tmp_path / "export")
    exports.write_parquet(table.read(), export_dir, "date")
    table.replace(create_dated_df(spark, (DAYS[0], 9)))
    exports.write_parquet(table.read(), export_dir, "date")
    assert collect_sorted_numbers(spark.read.parquet(export_dir)) == [9]


@pytest.mark.parametrize("count", [0, 1, 100])
def test_json_export_writes_one_ordered_array_per_file(
    spark, configure, tmp_path, count
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(count, numPartitions=3).selectExpr(
        "id", "string(null) as gap", "'a\"\n' as text"
    )
    exports.write_json_records(df, str(tmp_path))
    arrays = [json.loads(file.read_text()) for file in sorted(tmp_path.glob("part-*"))]
    assert arrays
    assert sum(arrays, []) == [
        {"id": n, "gap": None, "text": 'a"\n'} for n in range(count)
    ]


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        exports.write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def make_stub_session(master: str, checkpoint_dir: str | None):
    dir_history = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: dir_history[-1],
        setCheckpointDir=dir_history.append,
    )
    return SimpleNamespace(
        conf={scratch.CHECKPOINT_SETTING: checkpoint_dir}, sparkContext=context
    )


def test_scratch_space_uses_shared_checkpoint_dir_on_cluster():
    cluster_session = make_stub_session("yarn", "hdfs:///shared")
    assert scratch.get_shared_folder(cluster_session) == "hdfs:///shared"
    assert cluster_session.sparkContext.getCheckpointDir() == "hdfs:///shared"
    assert Path(scratch.get_shared_folder(make_stub_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_stub_session("yarn", None))

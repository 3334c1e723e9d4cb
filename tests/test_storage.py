"""Tests for tables, changelogs and scratch folders under retries, crashes and reruns."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from accesswatch.session import settings
from accesswatch.sources.tables import POSITION_COLUMNS, POSITION_SCHEMA
from accesswatch.storage.changelog import Changelog
from accesswatch.storage.files import Location
from accesswatch.storage.positions import append_new_positions, with_segment
from accesswatch.storage.scratch import CHECKPOINT_SETTING, create_scratch_folder
from accesswatch.storage.table import Table
from tests.support import assert_rows_equal, make_df, rows_moved

SCHEMA = "key string, amount bigint, day bigint"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path), SCHEMA, "day")


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, records, SCHEMA)


def add_up(amounts):
    return amounts.groupBy("key", "day").agg(F.sum("amount").alias("amount"))


def test_replace_overwrites_only_given_partitions(open_table, rows):
    open_table().append(rows(("a", 1, -1), ("b", 2, 2), ("c", 3, 3)))
    open_table().replace(rows(("d", 4, 2)), also=[3])
    assert_rows_equal(open_table().read(), [("a", 1, -1), ("d", 4, 2)])
    assert_rows_equal(open_table().read([2, 9]), [("d", 4, 2)])


def test_append_new_positions_deduplicates_and_skips_empty_commits(spark, tmp_path):
    def append_positions(*positions):
        append_new_positions(
            table, with_segment(make_df(spark, positions, POSITION_SCHEMA))
        )

    table = Table(spark, str(tmp_path), f"{POSITION_SCHEMA}, segment bigint", "segment")
    first = [("a", 0, 5), ("a", 0, 9), ("a", 0, 2**40)]
    second = [("a", 1, 5), ("A", 0, 5), ("a", 0, -1)]
    append_positions(*first, *first)
    for _ in range(2):
        append_positions(*first, *second)
    append_positions()
    assert_rows_equal(table.read().drop("segment"), first + second)
    assert table.version == 2


def test_appending_new_offsets_reads_no_rows_regardless_of_partition_count(
    spark, tmp_path
):
    def append_and_count_reads(positions):
        with rows_moved(spark) as metrics:
            append_new_positions(
                table, with_segment(make_df(spark, positions, POSITION_SCHEMA))
            )
        return metrics.read

    table = Table(
        spark,
        str(tmp_path),
        f"{POSITION_SCHEMA}, segment bigint",
        "segment",
        POSITION_COLUMNS,
    )
    offset_counts = {partition: 3 + partition % 37 for partition in range(300)}
    old = [
        ("a", partition, offset)
        for partition, count in offset_counts.items()
        for offset in range(count)
    ]
    new = [
        ("a", partition, count + delta)
        for partition, count in offset_counts.items()
        for delta in (0, 1)
    ]
    far_ahead = [("a", partition, 1_000) for partition in offset_counts]
    missing = old.pop(1_000)
    assert [
        append_and_count_reads(positions) for positions in (old, new, far_ahead)
    ] == [0, 0, 0]
    assert append_and_count_reads(far_ahead) == len(far_ahead)
    append_and_count_reads(old + new)
    assert table.version == 3
    append_and_count_reads([missing, *new])
    assert_rows_equal(table.read().drop("segment"), [*old, missing, *new, *far_ahead])


def test_already_stored_offsets_cause_no_extra_batch_scans(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path / "table"),
        f"{POSITION_SCHEMA}, segment bigint",
        "segment",
        POSITION_COLUMNS,
    )
    positions = [("a", 0, offset) for offset in (1, 2, 2**30, 2**40, 2**40 + 1)]
    make_df(spark, positions, POSITION_SCHEMA).write.parquet(
        batch_path := str(tmp_path / "batch")
    )
    append_new_positions(
        table, with_segment(make_df(spark, stored := positions[1:3], POSITION_SCHEMA))
    )
    with rows_moved(spark) as metrics:
        append_new_positions(table, with_segment(spark.read.parquet(batch_path)))
    assert metrics.read == 2 * len(positions) + len(stored)
    assert_rows_equal(table.read().drop("segment"), positions)
    assert table.marks == {"a+0": 2**40 + 1}


def test_appended_since_returns_new_rows_until_compaction(open_table, rows):
    table = open_table()
    table.append(rows(("a", 1, 1)))
    table.append(rows(("b", 2, 1)))
    assert [table.appended_since(version).count() for version in (0, 2)] == [2, 0]
    assert_rows_equal(table.appended_since(1), [("b", 2, 1)])
    table.compact()
    assert table.appended_since(1) is None


def test_positions_are_deduplicated_without_high_water_marks(spark, tmp_path):
    table = Table(spark, str(tmp_path), f"{POSITION_SCHEMA}, segment bigint", "segment")
    positions_df = with_segment(
        make_df(spark, [("a", 0, 1), ("a", 1, 2)], POSITION_SCHEMA)
    )
    table.append(positions_df)
    for partition in (0, 1):
        append_new_positions(
            table, positions_df.filter(col("msg_partition") == partition)
        )
    assert table.read().count() == 2


@pytest.mark.usefixtures("small_tiers")
def test_repeated_appends_are_compacted(spark, open_table, rows, tmp_path):
    appended = [("a", amount, 1) for amount in range(5)]
    for row in appended:
        open_table().append(rows(row))
    stored_df = Table.open(spark, str(tmp_path)).read()
    assert_rows_equal(stored_df, appended)
    assert len(stored_df.inputFiles()) == 2


@pytest.mark.usefixtures("small_tiers")
@pytest.mark.parametrize(
    ("change", "stored_rows"), [(Table.upsert, 5), (Table.merge, 3)]
)
def test_upsert_and_merge_combine_changes_with_stored_rows(
    open_table, rows, change, stored_rows
):
    change(open_table(), rows(("old", 7, 0)), add_up)
    untouched_files = open_table().read([0]).inputFiles()
    for _ in range(5):
        change(open_table(), rows(("a", 1, 1), (None, 2, 1)), add_up)
    table = open_table()
    expected = [("old", 7, 0), ("a", 5, 1), (None, 10, 1)]
    assert_rows_equal(table.read_combined(add_up), expected)
    assert table.read().count() == stored_rows
    table.compact(add_up)
    assert_rows_equal(table.read(), expected)
    assert table.read([0]).inputFiles() == untouched_files


def test_write_failure_before_commit_leaves_table_unchanged(
    open_table, rows, monkeypatch
):
    open_table().merge(rows(("a", 1, 1)), add_up, marks={"input": 1})

    def raise_storage_error(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "add_file", raise_storage_error)
        open_table().merge(rows(("a", 2, 1)), add_up, marks={"input": 2})
    assert_rows_equal(open_table().read(), [("a", 1, 1)])
    assert open_table().marks == {"input": 1}


def test_stale_writer_is_rejected(open_table, rows):
    first_writer = open_table()
    stale_writer = open_table()
    first_writer.append(rows(("a", 1, 1)))
    with pytest.raises(RuntimeError, match="only one writer"):
        stale_writer.append(rows(("b", 2, 2)))
    assert_rows_equal(open_table().read(), [("a", 1, 1)])


def test_draft_is_published_atomically_or_discarded(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    with pytest.raises(KeyError), folder.draft() as draft:
        draft.add_file("half", "done")
        raise KeyError
    for text in ("first", "second"):
        with folder.draft() as draft:
            draft.add_file("result", text)
            draft.publish_as(folder.next_edition())
    published = {
        path.name: (path / "result").read_text() for path in tmp_path.iterdir()
    }
    assert published == {"edition=1": "first", "edition=2": "second"}


def test_writer_deletes_only_its_own_superseded_folders(open_table, rows, tmp_path):
    open_table().append(rows(("earlier run", 1, 1)))
    (earlier_folder,) = tmp_path.glob("data/*/day=1")
    table = open_table()
    table.append(rows(("this run", 2, 1)))
    table.compact()
    assert len(table.unused_folders()) == 2
    table.remove_superseded(grace_secs=0)
    assert table.unused_folders() == [str(earlier_folder)]
    assert len(table.read().inputFiles()) == 1
    assert_rows_equal(table.read(), [("earlier run", 1, 1), ("this run", 2, 1)])


def test_changelog_batch_writes_are_idempotent(spark, rows, tmp_path):
    changelog = Changelog(spark, str(tmp_path / "log"), SCHEMA)
    assert changelog.read().isEmpty()
    for batch_id, amount in [(9, 5), (10, 3), (10, 3)]:
        changelog.write_batch(rows((None, amount, 1)), batch_id)
    assert_rows_equal(changelog.read(), [(None, 5, 1, 9), (None, 3, 1, 10)])
    assert_rows_equal(changelog.latest(["key"]), [(None, 3, 1)])


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = Path(create_scratch_folder(spark, "test"))
    second = Path(create_scratch_folder(spark, "test"))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.parent == second.parent == Path(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_settings_are_restored_after_exception(spark):
    config_keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"]
    original_values = [spark.conf.get(key, None) for key in config_keys]
    with pytest.raises(KeyError), settings(spark, dict.fromkeys(config_keys, "3")):
        raise KeyError
    assert [spark.conf.get(key, None) for key in config_keys] == original_values

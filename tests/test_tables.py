"""Tests for versioned tables: atomic commits, upserts, compaction, rollback and version expiry."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.comparing import get_physical_plan, count_shuffled_rows, values
from tests.conftest import settings_changed
from tests.events import at, day
from tillworks.files import ManagedFolders
from tillworks.jobs import maintenance
from tillworks.jobs.maintenance import (
    CompactionError,
    compact,
    list_data_files,
    expire_versions,
    remove_owned_files,
    roll_back,
    unused_files,
)
from tillworks.names import UnsafeNameError
from tillworks.operators.frames import literal_frame
from tillworks.operators.upsert import upsert
from tillworks.sinks.keys import KEY_BUCKETS_SETTING
from tillworks.sinks.table import (
    ConcurrentWriteError,
    SchemaMismatchError,
    UnknownVersionError,
    VersionedTable,
)
from tillworks.sinks.writes import delete_insert, merge

SCHEMA = "id string, seq int, note string, day date"


@pytest.fixture
def table(warehouse):
    return warehouse.table("test.rows", ["day"])


@pytest.fixture
def rows(spark):
    return lambda *records: literal_frame(spark, records, SCHEMA)


def get_version_files(table, version=None):
    return set(table.files_in((version or table.version()).paths))


def write_small_files(table, df, writers):
    """Write `df` without rebalancing, so each task writes a file to every day partition."""
    folders = table.stage(df.repartition(writers, "id"), ["day"])
    return table.commit(table.create_if_absent(SCHEMA).adding(folders), "import")


def test_upsert_inserts_new_keys_and_updates_on_equal_or_higher_sequence(rows):
    target_df = rows(
        *((key, 10, "stored", day(0)) for key in "abce"), ("n", None, "stored", day(0))
    )
    source_seqs = {"a": 9, "b": 10, "c": 11, "d": 1, "n": 5}
    source_df = rows(
        *((key, seq, "incoming", day(0)) for key, seq in source_seqs.items())
    )
    assert dict(
        values(upsert(target_df, source_df, ["id"], ["seq"]), "id", "note")
    ) == {
        "a": "stored",
        "b": "incoming",
        "c": "incoming",
        "d": "incoming",
        "e": "stored",
        "n": "stored",
    }


@pytest.mark.usefixtures("either_size")
def test_random_merges_match_reference_implementation(table, rows):
    rng = random.Random(3)
    expected = {}
    for batch_id in range(3):
        batch = [
            (
                key,
                rng.randrange(3),
                f"turn {batch_id}",
                rng.choice([day(0), day(1), None]),
            )
            for key in rng.sample("abcdefghijkl", 8)
        ]
        expected |= {
            row[0]: row for row in batch if row[1] >= expected.get(row[0], row)[1]
        }
        merge(table, rows(*batch), ["id"], ["seq"])
    assert values(table.read()) == sorted(expected.values())


@pytest.mark.usefixtures("as_if_huge")
def test_merge_shuffle_does_not_grow_with_table_size(spark, warehouse, rows):
    batch_df = rows(*((f"k{n}", n % 3, "incoming", day(40)) for n in range(-50, 50)))
    shuffled_rows = []
    for days in (2, 20):
        table = warehouse.table(f"test.days_{days}", ["day"])
        table.replace(
            rows(*((f"k{n}", 1, "stored", day(n // 200)) for n in range(200 * days)))
        )
        merge(table, rows(("yesterday", 1, "stored", day(39))), ["id"], ["seq"])
        expected = values(upsert(table.read(), batch_df, ["id"], ["seq"]))
        shuffled_rows.append(
            count_shuffled_rows(spark, partial(merge, table, batch_df, ["id"], ["seq"]))
        )
        assert values(table.read()) == expected
    assert 0 < shuffled_rows[0] == shuffled_rows[1] < 1000


def test_merge_inserts_new_keys_without_reading_old_files(table, rows):
    (old_file,) = get_version_files(table, table.replace(rows(("a", 1, "", day(0)))))
    merge(table, rows(("b", 1, "", day(1))), ["id"], ["seq"])
    # Corrupt the old file so that any attempt to read it fails.
    Path(table.data.child(old_file)).write_text("damaged")
    merge(
        table, rows(("a", 0, "too old", day(1)), ("c", 1, "", day(1))), ["id"], ["seq"]
    )
    assert values(table.read().filter(col("day") == day(1)), "id") == ["b", "c"]


def test_merge_is_correct_after_rollback_compaction_and_bucket_count_change(
    spark, table, rows
):
    initial = write_small_files(
        table, rows(*((f"k{n}", 1, "old", day(0)) for n in range(9))), writers=3
    )
    for seq in (8, 9):
        merge(table, rows(("k0", seq, "undone", day(0))), ["id"], ["seq"])
    roll_back(table, initial.number)
    merge(table, rows(("k0", 2, "new", day(1))), ["id"], ["seq"])
    compact(table)
    with settings_changed(spark, {KEY_BUCKETS_SETTING: 3}):
        merge(
            table,
            rows(("k0", 1, "stale", day(0)), ("k1", 2, "new", day(1))),
            ["id"],
            ["seq"],
        )
    assert values(table.read(), "note") == ["new"] * 2 + ["old"] * 7


def test_merge_rewrites_only_files_with_updated_rows(table, rows):
    before = write_small_files(
        table, rows(*((f"k{n}", 1, "", day(n % 2)) for n in range(40))), writers=4
    )
    merge(
        table,
        rows(("k0", 2, "moved", day(5)), ("k1", 0, "too old", day(1))),
        ["id"],
        ["seq"],
    )
    assert len(get_version_files(table, before) - get_version_files(table)) == 1
    assert table.read().count() == 40
    assert values(table.read().filter("note != ''"), "id", "day") == [("k0", day(5))]


def test_merge_handles_partition_values_that_need_escaping(spark, warehouse):
    table = warehouse.table("test.odd", ["site"])
    sites = ["a/b", "50% off", "x=y", "a b*", "[1]", "a+b", None]

    def make_batch(seq):
        records = [(row_id, seq, site) for row_id, site in enumerate(sites)]
        return literal_frame(spark, records, "id int, seq int, site string")

    for seq in (1, 2):
        merge(table, make_batch(seq), ["id"], ["seq"])
    assert values(table.read()) == values(make_batch(2))


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", 1, "old", day(0))))
    new_df = rows(("a", 2, "new", day(0))).repartition(1)
    with pytest.raises(Exception, match="the executor died"):
        table.replace(
            new_df.withColumn("note", raise_error("the executor died").cast("string"))
        )
    assert values(table.read(), "note") == ["old"]


def test_reads_have_snapshot_isolation(table, rows):
    table.replace(rows(("a", 1, "old", day(0))))
    snapshot_df = table.read()
    merge(table, rows(("a", 2, "new", day(0))), ["id"], ["seq"])
    assert (values(snapshot_df, "note"), values(table.read(), "note")) == (
        ["old"],
        ["new"],
    )


def test_write_rejects_stale_base_version(warehouse, table, rows):
    base = table.create_if_absent(SCHEMA)
    warehouse.table("test.rows").append(rows(("first", 1, "", day(0))))
    with pytest.raises(ConcurrentWriteError):
        table.write(base, rows(("second", 1, "", day(0))), "append")
    assert values(table.read(), "id") == ["first"]


def test_exactly_one_concurrent_commit_succeeds(warehouse, table):
    barrier = Barrier(2)

    def try_commit(operation, base):
        barrier.wait()
        with suppress(ConcurrentWriteError):
            return warehouse.table("test.rows").commit(base, operation).operation

    with ThreadPoolExecutor(2) as pool:
        for _ in range(200):
            results = pool.map(try_commit, "ab", [table.create_if_absent(SCHEMA)] * 2)
            assert list(filter(None, results)) == [table.version().operation]


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, table, rows):
    for seq in (1, 2):
        table.replace(rows(("a", seq, "", day(0))))
    for reader in (spark.read, spark.read.schema(SCHEMA)):
        with pytest.raises(Exception, match="NOT_PLAIN_PARQUET"):
            reader.parquet(table.path).collect()


def test_catalog_name_resolves_to_current_version_in_another_session(
    spark, tmp_path, rows
):
    table = VersionedTable(spark, str(tmp_path / "it's named"), ["day"], "shown.rows")
    other_session = spark.newSession()
    initial = write_small_files(
        table, rows(*((f"k{n}", 1, "", [day(0), None][n % 2]) for n in range(20))), 3
    )
    table_by_path = VersionedTable(spark, table.path)
    extra_column_df = rows(("k1", 2, "", None)).withColumn("more", lit(1))
    operations = [
        lambda: merge(table_by_path, rows(("k0", 2, "moved", day(5))), ["id"], ["seq"]),
        lambda: delete_insert(table_by_path, extra_column_df, ["id"]),
        lambda: roll_back(table_by_path, initial.number),
    ]
    for operation in operations:
        operation()
        assert values(other_session.table("shown.rows")) == values(table.read())
    with pytest.raises(ValueError, match="is taken"):
        VersionedTable(
            spark, str(tmp_path / "other"), name="shown.rows"
        ).create_if_absent(SCHEMA)


def test_merge_retries_from_latest_version_after_write_conflict(
    warehouse, table, rows, monkeypatch
):
    table.replace(rows(("a", 1, "stored", day(0))))
    concurrent_batches = [rows(("a", 3, "rival", day(1)))]
    original_stage = table.stage

    def stage_after_concurrent_merge(*args):
        if concurrent_batches:
            merge(
                warehouse.table("test.rows"), concurrent_batches.pop(), ["id"], ["seq"]
            )
        return original_stage(*args)

    monkeypatch.setattr(table, "stage", stage_after_concurrent_merge)
    merge(
        table, rows(("a", 2, "slow", day(0)), ("b", 1, "slow", day(0))), ["id"], ["seq"]
    )
    assert values(table.read(), "id", "note") == [("a", "rival"), ("b", "slow")]


def test_writes_reject_unsafe_column_names_and_schema_mismatches(table, rows):
    df = rows(("a", 1, "", day(0)))
    with pytest.raises(UnsafeNameError):
        table.replace(df.withColumnRenamed("note", "no te"))
    table.create_if_absent(SCHEMA)
    with pytest.raises(SchemaMismatchError):
        merge(table, df.withColumn("seq", lit("1")), ["id"], ["seq"])


def test_date_filter_prunes_partitions(table, rows):
    table.replace(rows(("a", 1, "", day(0)), ("b", 1, "", day(1))))
    plan = get_physical_plan(table.read().filter(col("day") == day(1)))
    assert "2025-03-04" in plan.partition("PartitionFilters")[2].splitlines()[0]


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize(
    ("keys", "left"), [(["id"], []), (["id", "day"], [("a", 2, None)])]
)
def test_delete_insert_replaces_all_matching_rows_and_adds_columns(
    table, rows, keys, left
):
    table.replace(
        rows(("a", 1, "", day(0)), ("a", 2, "", day(1)), ("b", 1, "", day(0)))
    )
    delete_insert(table, rows(("a", 3, "", day(0))).withColumn("added", lit(7)), keys)
    assert values(table.read(), "id", "seq", "added") == [
        *left,
        ("a", 3, 7),
        ("b", 1, None),
    ]


def test_compaction_preserves_rows_and_skips_single_file_partitions(table, rows):
    records = [
        *((f"k{n}", n, None, day(0)) for n in range(30)),
        ("alone", 1, "", day(1)),
    ]
    before = write_small_files(table, rows(*records, *records[:3]), writers=4)
    after = compact(table)
    assert values(list_data_files(table, after).groupBy("day").count()) == [
        (day(0), 1),
        (day(1), 1),
    ]
    assert values(table.read(after)) == values(table.read(before))
    assert len(get_version_files(table, before) & get_version_files(table, after)) == 1
    assert compact(table) == after


def test_compaction_splits_partition_larger_than_target_file_size(table, rows):
    before = write_small_files(
        table, rows(*((f"k{n}", n, "", day(0)) for n in range(200))), writers=8
    )
    partition_bytes = sum(values(list_data_files(table, before), "size_bytes"))
    compact(table, target_bytes=partition_bytes // 3 + 1)
    assert (len(get_version_files(table)), table.read().count()) == (3, 200)


def test_compaction_distributes_duplicate_rows_across_files(table, rows):
    for _ in range(6):
        before = table.append(rows(*[("copy", 1, "", day(0))] * 5))
    compact(
        table,
        target_bytes=sum(values(list_data_files(table, before), "size_bytes")) // 3 + 1,
    )
    assert (len(get_version_files(table)) > 1, table.read().count()) == (True, 30)


def test_compaction_does_not_rewrite_large_files(table, rows):
    large_files = get_version_files(
        table, table.append(rows(*((f"k{n}", n, "", day(0)) for n in range(2000))))
    )
    for i in range(3):
        table.append(rows((f"straggler {i}", 1, "", day(0))))
    compact(
        table,
        small_bytes=max(values(list_data_files(table, table.version()), "size_bytes")),
    )
    assert large_files < get_version_files(table)
    assert (len(get_version_files(table)), table.read().count()) == (2, 2003)


def test_compaction_does_not_commit_on_data_loss(table, rows, monkeypatch):
    before = write_small_files(
        table, rows(*((f"k{n}", n, "", day(0)) for n in range(20))), writers=4
    )
    monkeypatch.setattr(
        maintenance, "_one_task_per_file", lambda df, *_: df.filter("seq > 0")
    )
    with pytest.raises(CompactionError):
        compact(table)
    assert table.version() == before


def test_rollback_restores_version_and_is_reversible(table, rows):
    table.replace(rows(("a", 1, "good", day(0))))
    merge(
        table, rows(("a", 2, "bad", day(1)), ("b", 1, "bad", day(1))), ["id"], ["seq"]
    )
    roll_back(table, 0)
    assert values(table.read()) == [("a", 1, "good", day(0))]
    roll_back(table, 1)
    assert values(table.read(), "note") == ["bad", "bad"]
    with pytest.raises(UnknownVersionError):
        roll_back(table, 9)


def test_expiry_cleanup_keeps_exactly_the_files_of_retained_versions(table, rows):
    write_small_files(
        table, rows(*((f"k{n}", 1, "", day(n % 2)) for n in range(20))), writers=3
    )
    for seq in (2, 3):
        merge(table, rows(("k0", seq, "", day(0))), ["id"], ["seq"])
    retained_versions = table.history()[-2:]
    expected = [values(table.read(version)) for version in retained_versions]
    referenced_files = set().union(
        *(get_version_files(table, version) for version in retained_versions)
    )

    expire_versions(table, keep_last=2)
    assert remove_owned_files(table, unused_files(table, datetime.now(UTC))) > 0
    data_dir = Path(table.data.path)
    assert {
        str(file.relative_to(data_dir)) for file in data_dir.rglob("part-*")
    } == referenced_files
    assert [
        values(table.read(table.version(version.number)))
        for version in retained_versions
    ] == expected
    with pytest.raises(UnknownVersionError):
        roll_back(table, retained_versions[0].number - 1)


def test_expiry_is_idempotent(table, rows):
    for seq in (1, 2, 3):
        table.replace(rows(("a", seq, "", day(0))))
    assert [len(expire_versions(table, keep_last=2)) for _ in range(2)] == [1, 0]
    roll_back(table, 1)
    assert values(table.read(), "seq") == [2]


def test_expired_files_from_other_runs_are_listed_but_not_deleted(
    warehouse, table, rows
):
    for seq in (1, 2):
        table.replace(rows(("a", seq, "", day(0))))
    reopened_table = warehouse.table("test.rows")
    (expired_version,) = expire_versions(reopened_table, keep_last=1)
    unused_df = unused_files(reopened_table, datetime.now(UTC))
    assert remove_owned_files(reopened_table, unused_df) == 0
    (file,) = (
        Path(table.data.child(name))
        for name in get_version_files(table, expired_version)
    )
    assert values(unused_df) == [(f"file:{file}", file.stat().st_size)]


def test_orphan_files_are_listed_only_when_older_than_cutoff(table, rows):
    for seq in (1, 2):
        table.replace(rows(("a", seq, "", day(0))))
    (orphan_file,) = table.files_in(
        table.stage(rows(("a", 3, "", day(0))), ["day", "seq"])
    )
    unused_paths = values(unused_files(table, datetime.now(UTC)), "path")
    assert unused_paths == [f"file:{table.data.child(orphan_file)}"]
    assert unused_files(table, at()).isEmpty()


def test_unmanaged_folder_cannot_be_removed(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folders = ManagedFolders(spark, str(tmp_path))
    for name in ("theirs", f"{folders.new_name('mine')}/../theirs"):
        with pytest.raises(PermissionError):
            folders.remove(name)
    assert (tmp_path / "theirs").is_dir()

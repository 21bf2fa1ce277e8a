"""Test versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from reelmill.operators.merging import Merge
from reelmill.schemas import LONG, TEXT, schema
from reelmill.storage.filesystem import FileSystem
from reelmill.storage.scratch import Scratch
from reelmill.storage.tables import VersionedTable, overwrite, read_table
from tests.support import assert_rows, make_df, write_landing_files

COUNTS_SCHEMA = schema(key=TEXT, n=LONG)
SUM_MERGE = Merge.summing(["key"], "n")


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, records, COUNTS_SCHEMA)


def list_commit_dirs(path):
    return sorted(entry.name for entry in Path(path).iterdir() if entry.is_dir())


def test_new_table_is_empty(spark, path):
    table = VersionedTable(spark, path, COUNTS_SCHEMA, merge=SUM_MERGE)
    assert not table.has_commits()
    assert table.read().dtypes == [("key", "string"), ("n", "bigint")]
    assert_rows(table.read(), [])


def test_append_is_idempotent_across_compaction(spark, path, rows):
    for batch_id in (0, 0, 1, 1, 2, 2):
        table = VersionedTable(
            spark, path, COUNTS_SCHEMA, merge=SUM_MERGE, compact_every=2
        )
        table.append(rows(("a", 1), (str(batch_id), 1)), batch_id)
    assert_rows(table.read(), [("a", 3), ("0", 1), ("1", 1), ("2", 1)])
    assert [Path(commit_dir).name for commit_dir in table.superseded()] == [
        "batch=0",
        "batch=1",
    ]


def test_append_only_table_is_compacted(spark, path, rows):
    table = VersionedTable(spark, path, COUNTS_SCHEMA, compact_every=3)
    for batch_id in range(4):
        table.append(rows(("a", 1)), batch_id)
    assert_rows(table.read(), [("a", 1)] * 4)
    assert len(table.superseded()) == 3


def test_append_rejects_stale_batch_id_after_checkpoint_loss(spark, path, rows):
    table = VersionedTable(spark, path, COUNTS_SCHEMA)
    table.append(rows(("a", 1)), 5)
    with pytest.raises(ValueError, match="progress folder"):
        table.append(rows(("b", 1)), 0)


def test_failed_write_leaves_table_unchanged(spark, path, rows):
    table = VersionedTable(spark, path, COUNTS_SCHEMA, partition_by=["key"])
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="out of disk"):
        table.replace(
            table.read().withColumn("n", raise_error("out of disk").cast("long"))
        )
    assert_rows(table.read(), [("a", 1)])
    table.replace(table.read().withColumn("key", lit("b")))
    assert_rows(read_table(spark, path, COUNTS_SCHEMA), [("b", 1)])


def test_cleanup_removes_only_versions_from_current_run(spark, path, rows):
    VersionedTable(spark, path, COUNTS_SCHEMA).replace(rows(("earlier run", 1)))
    table = VersionedTable(spark, path, COUNTS_SCHEMA)
    for n in range(3):
        table.replace(rows(("this run", n)))
    assert [name.split("-")[1] for name in list_commit_dirs(path)] == ["1", "3", "4"]


def test_versioned_table_rejects_plain_table_path(spark, path, rows):
    overwrite(rows(("a", 1)), path, ["key"])
    assert_rows(read_table(spark, path, COUNTS_SCHEMA), [("a", 1)])
    with pytest.raises(ValueError, match="plain table"):
        VersionedTable(spark, path, COUNTS_SCHEMA)


def test_overwrite_rejects_versioned_table(spark, path, rows):
    VersionedTable(spark, path, COUNTS_SCHEMA).append(rows(("a", 1)), 0)
    with pytest.raises(ValueError, match="history"):
        overwrite(rows(), path)
    assert_rows(read_table(spark, path), [("a", 1)])


def test_append_rejects_schema_mismatch(spark, path, rows):
    VersionedTable(spark, path, COUNTS_SCHEMA).append(rows(("a", 1)), 0)
    with pytest.raises(ValueError, match="other columns"):
        VersionedTable(spark, path, schema(key=TEXT)).append(rows(("b", 1)), 1)


def test_read_table_merges_on_read_given_only_path(spark, path, rows):
    table = VersionedTable(spark, path, COUNTS_SCHEMA, merge=SUM_MERGE)
    table.replace(rows(("a", 1), (None, 1), ("gone", 1), ("untouched", 1)))
    table.append(rows(("a", 2), (None, 3), ("gone", -1)), 0)
    for _ in range(2):
        assert_rows(read_table(spark, path), [("a", 3), (None, 4), ("untouched", 1)])
        VersionedTable.open(spark, path).compact()


def test_compaction_can_skip_small_change_to_large_table(spark, path, rows):
    table = VersionedTable(spark, path, COUNTS_SCHEMA, merge=SUM_MERGE)
    table.upsert(spark.range(50_000).selectExpr("string(id) AS key", "1L AS n"))
    table.append(rows(("7", 2), ("new", 5)), 0)
    table.compact(unless_small=True)
    assert table.superseded() == []
    for _ in range(2):
        assert_rows(table.read().groupBy("n").count(), [(1, 49_999), (3, 1), (5, 1)])
        table.compact()
    assert len(table.superseded()) == 2


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    write_landing_files(tmp_path, {"a": "new", "b": "old"})
    with pytest.raises(FileExistsError):
        FileSystem(spark, str(tmp_path)).move(str(tmp_path / "a"), str(tmp_path / "b"))
    assert (tmp_path / "b").read_text() == "old"


def test_scratch_tables_are_stored_in_checkpoint_dir(spark, rows):
    scratch = Scratch(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.folder.startswith(checkpoint_dir)
    scratch_table = scratch.save(rows(("a", 2), ("b", 3)), total="sum(n)")
    assert (scratch_table.count, scratch_table.metrics) == (2, {"total": 5})
    assert_rows(scratch_table.rows, [("a", 2), ("b", 3)])
    scratch.release(scratch_table)
    assert FileSystem(spark, scratch.folder).folders(scratch.folder) == []


def test_scratch_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        Scratch(SimpleNamespace(conf={}, sparkContext=spark_context), "test")

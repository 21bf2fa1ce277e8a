"""Tests that event batches are appended exactly once and that compaction preserves all rows."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelmill.functions.time import DAY
from reelmill.plans.events import compact_events
from reelmill.schemas import EVENT_SCHEMA
from reelmill.storage.day_tables import DayTable
from reelmill.storage.filesystem import FileSystem
from reelmill.storage.rewrites import RewriteJournal
from reelmill.storage.tables import overwrite
from tests.support import assert_rows, make_event, make_df

INITIAL_EVENTS = [
    make_event("like", 5),
    make_event("like", 5),
    make_event("commented", DAY + 5, comment=""),
]
LATE_EVENTS = [make_event("like", 6), make_event("like", 2**62)]


@pytest.fixture
def table(spark, tmp_path):
    table = DayTable(spark, str(tmp_path / "events"), EVENT_SCHEMA)
    for batch_id, row in enumerate(INITIAL_EVENTS):
        table.append(make_df(spark, [row], EVENT_SCHEMA), batch_id)
    return table


def list_data_files(table, day="*"):
    return sorted(Path(table.path).glob(f"day_start={day}/*.parquet"))


def test_rewrites_only_partitions_with_new_rows(spark, table):
    assert table.compact() == [0, DAY]
    unaffected_files = list_data_files(table, DAY)
    table.append(make_df(spark, LATE_EVENTS, EVENT_SCHEMA), 3)
    expected = [
        (0, 3, 2, 1, True),
        (DAY, 1, 1, 1, False),
        (2**62 // DAY * DAY, 1, 1, 1, True),
    ]
    assert_rows(compact_events(spark, table.path), expected)
    assert list_data_files(table, DAY) == unaffected_files
    assert_rows(table.read(), INITIAL_EVENTS + LATE_EVENTS)

    paths_before = sorted(Path(table.path).rglob("*"))
    assert table.compact() == []
    assert sorted(Path(table.path).rglob("*")) == paths_before


def test_splits_large_partition_by_target_file_size(spark, table):
    likes_df = spark.range(20_000).selectExpr(
        "id", "id", "'like'", "7L", "''", "sha(string(id))"
    )
    table.append(likes_df.toDF(*EVENT_SCHEMA.names), 3, apart_by="user_id % 20")
    table.compact(file_bytes=300_000)
    sizes = [file.stat().st_size for file in list_data_files(table, 0)]
    assert 1 < len(sizes) <= math.ceil(sum(sizes) / 300_000)
    assert len(pq.read_table(table.path)) == 20_003


@pytest.mark.parametrize(
    "failing", [(FileSystem, "move"), (RewriteJournal, "_carry_out")]
)
def test_recovers_from_crash_without_data_loss_or_duplicates(
    spark, table, monkeypatch, failing
):
    original_method = getattr(*failing)

    def crash_after_call(*args):
        original_method(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(*failing, crash_after_call)
        table.append(make_df(spark, LATE_EVENTS, EVENT_SCHEMA), 3)
        table.compact()
    reopened_table = DayTable(spark, table.path, EVENT_SCHEMA)
    for batch_id in (3, 4):
        reopened_table.append(make_df(spark, LATE_EVENTS, EVENT_SCHEMA), batch_id)
    reopened_table.compact()
    assert_rows(reopened_table.read(), INITIAL_EVENTS + LATE_EVENTS * 2)
    assert len(list_data_files(table)) == 3


def test_rejects_overwrite_and_append_after_checkpoint_loss(spark, table):
    with pytest.raises(ValueError, match="history"):
        overwrite(make_df(spark, LATE_EVENTS, EVENT_SCHEMA), table.path)
    with pytest.raises(ValueError, match="progress folder"):
        table.append(make_df(spark, LATE_EVENTS, EVENT_SCHEMA), 0)

"""Tests that erasure removes a user from every stored file and preserves other users' rows."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelmill.operators.merging import Merge
from reelmill.plans import erasure
from reelmill.plans.erasure import find_dormant_owners, erase_users
from reelmill.plans.hourly import run_pipeline
from reelmill.plans.lake import CoreTables, Lake
from reelmill.plans.users import load_users_by_file
from reelmill.schemas import EVENT_SCHEMA, USER_SCHEMA, VIDEO_SCHEMA
from reelmill.sources.delivery import Delivery
from reelmill.storage.day_tables import DayTable
from reelmill.storage.rewrites import RewriteJournal
from reelmill.storage.tables import PROGRESS_NAME, VersionedTable, overwrite, read_table
from tests.support import (
    USER_HEADER,
    VIDEO_HEADER,
    ask,
    assert_rows,
    csv_text,
    make_event,
    make_df,
    write_landing_files,
    user,
    make_video,
)

ERASED_USER_ID = 77


def read_stored_owner_ids(directory):
    for file in Path(directory).rglob("*.parquet"):
        columns = pq.ParquetFile(file).read().to_pydict()
        yield from (
            id
            for name in ("id", "creator_id", "user_id")
            for id in columns.get(name, [])
        )


def test_interrupted_erasure_resumes_and_purges_old_versions(spark, lake, monkeypatch):
    profiles = [
        user(1),
        user(ERASED_USER_ID, country="UK"),
        user(ERASED_USER_ID, email=""),
        user(None),
    ]
    retained_events = [
        make_event("like", 5, user=1, video=2),
        make_event("created", 1, "a", user=1),
    ]
    events = [
        *retained_events,
        make_event("like", 5, user=ERASED_USER_ID),
        make_event("like", 10**6, user=ERASED_USER_ID),
    ]
    events.append(make_event("shared", 1, user=ERASED_USER_ID))
    lines = [
        json.dumps(dict(zip(EVENT_SCHEMA.names, row), tags=row[4] and [row[4]]))
        for row in events
    ]
    write_landing_files(
        lake.folders("users").landing, {"a.csv": csv_text(USER_HEADER, *profiles)}
    )
    load_users_by_file(spark, lake.folders("users"))
    write_landing_files(
        lake.folders("users").landing, {"b.csv": csv_text(USER_HEADER, user(2))}
    )
    videos_csv = csv_text(
        VIDEO_HEADER, make_video(1), make_video(2, creator=ERASED_USER_ID)
    )
    write_landing_files(lake.folders("videos").landing, {"a.csv": videos_csv})
    write_landing_files(lake.folders("events").landing, {"a.jsonl": "\n".join(lines)})
    run_pipeline(spark, lake.root, new_events_only=True, retry_delay=0)

    def simulate_crash(journal, entry):
        raise OSError("power cut")

    ids_df = spark.sql(f"VALUES {ERASED_USER_ID}, {ERASED_USER_ID}, NULL, 404")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(RewriteJournal, "_carry_out", simulate_crash)
        erase_users(spark, lake.root, ids_df)
    counts = {
        name: rows_after
        for name, _, rows_after in erase_users(spark, lake.root, ids_df).collect()
    }

    assert ERASED_USER_ID not in set(read_stored_owner_ids(lake.root))
    assert (
        counts["invalid_users"],
        counts["user_stats"],
        counts["likes_by_category"],
    ) == (1, 2, 0)
    core = CoreTables(spark, lake.core)
    assert_rows(core.events, retained_events)
    assert_rows(core.videos, [make_video(1)])
    assert [path.name for path in Path(lake.core, "users").glob("*=*")] == [
        "country=US"
    ]
    write_landing_files(
        lake.folders("users").landing, {"c.csv": csv_text(USER_HEADER, user(3))}
    )
    assert_rows(
        load_users_by_file(spark, lake.folders("users")).core,
        [user(1), user(2), user(3)],
    )


@pytest.mark.usefixtures("everything_hot")
@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_unversioned_tables_are_not_rescanned_for_row_counts(
    spark, tmp_path, monkeypatch, max_broadcast
):
    lake = Lake(str(tmp_path / "a site+1"))
    user_dirs, video_dirs, event_dirs = map(lake.folders, ["users", "videos", "events"])
    overwrite(
        make_df(spark, [user(1), user(ERASED_USER_ID, country="UK")], USER_SCHEMA),
        user_dirs.core,
        ["country"],
    )
    overwrite(
        make_df(spark, [user(None), user(ERASED_USER_ID, email="")] * 20, USER_SCHEMA),
        user_dirs.invalid,
    )
    merge_latest = Merge.latest(VIDEO_SCHEMA.names, ["id"], ["name"])
    video_table = VersionedTable(
        spark, video_dirs.core, VIDEO_SCHEMA, merge=merge_latest
    )
    for batch_id in (0, 1):
        video_table.append(
            make_df(
                spark,
                [make_video(1), make_video(2, creator=ERASED_USER_ID)],
                VIDEO_SCHEMA,
            ),
            batch_id,
        )
    overwrite(make_df(spark, [], VIDEO_SCHEMA), video_dirs.invalid)
    likes_df = make_df(
        spark,
        [make_event("like", 5, user=ERASED_USER_ID), make_event("like", 10**6)] * 2,
        EVENT_SCHEMA,
    )
    DayTable(spark, event_dirs.core, EVENT_SCHEMA).append(likes_df, 0)
    likes_df.write.parquet(
        f"{event_dirs.core}/{PROGRESS_NAME}/batches/1/day_start=0/lot=0"
    )
    unaffected_files = set(Path(event_dirs.core, "day_start=950400").iterdir())
    paths_read = set()

    def spy_read_table(spark, path, columns):
        paths_read.add(path)
        return read_table(spark, path, columns)

    monkeypatch.setattr(erasure, "read_table", spy_read_table)
    monkeypatch.setattr(erasure, "MAX_BROADCAST_KEYS", max_broadcast)
    report_df = erase_users(
        spark, lake.root, spark.sql(f"VALUES {ERASED_USER_ID}, {ERASED_USER_ID}, NULL")
    )
    expected = [
        ("core_users", 2, 1),
        ("invalid_users", 40, 20),
        ("core_videos", 2, 1),
        ("invalid_videos", 0, 0),
        ("core_events", 4, 2),
        ("invalid_events", 0, 0),
        ("top_liked_videos", 0, 1),
        ("average_like_comment_time_difference", 0, 0),
        ("user_stats", 0, 1),
        ("likes_by_category", 0, 0),
    ]
    assert_rows(report_df, expected)
    assert ERASED_USER_ID not in set(read_stored_owner_ids(lake.root))
    assert set(Path(event_dirs.core, "day_start=950400").iterdir()) == unaffected_files
    assert not paths_read & {user_dirs.core, user_dirs.invalid, event_dirs.core}


def test_dormant_owners_have_no_records_since_cutoff(spark, site_dir):
    delivery = Delivery(spark, site_dir)
    expected_sql = """
        SELECT id FROM (
            SELECT id, received_at FROM user_rows
            UNION SELECT creator_id, received_at FROM video_rows
            UNION SELECT user_id, received_at FROM video_events
        )
        WHERE id IS NOT NULL GROUP BY id HAVING max(received_at) < '2024-02-01'"""
    dormant_df = find_dormant_owners(
        {name: delivery.rows(name) for name in delivery.rules}, "2024-02-01"
    )
    assert_rows(dormant_df, ask(site_dir, expected_sql))

"""Tests for the jobs that load the user, video and daily likes tables."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelmill.domain.users import user_rules
from reelmill.domain.videos import video_rules
from reelmill.functions.time import WEEK
from reelmill.plans import users
from reelmill.plans.daily_likes import refresh_daily_likes
from reelmill.plans.full_load import load_videos
from reelmill.plans.incremental_load import load_new_files
from reelmill.plans.lake import CoreTables
from reelmill.plans.videos import load_videos_by_file
from reelmill.schemas import EVENT_SCHEMA, USER_SCHEMA, VIDEO_SCHEMA
from reelmill.storage.filesystem import FileSystem
from reelmill.storage.tables import VersionedTable, read_table
from tests.support import (
    USER_HEADER,
    VIDEO_HEADER,
    assert_rows,
    bytes_read,
    csv_text,
    make_event,
    list_file_names,
    make_df,
    write_landing_files,
    corrupt_parquet_files,
    user,
    make_video,
)

# The older timestamp sorts after the newer one when compared as strings.
OLD = "31.01.2024T10:00:00"
NEW = "01.03.2024T10:00:00"

USER_FILES = {
    "a.csv": csv_text(
        USER_HEADER, user(1, OLD), user(2, NEW), user(3, email="nowhere")
    ),
    "b.csv": csv_text(
        USER_HEADER, user(1, NEW, country="CA"), user(2, OLD, country="UK"), "4,Ida"
    ),
    "c.csv": csv_text(
        USER_HEADER, user(2, NEW, fname="Zoe"), user(1, "31.04.2024T10:00:00")
    ),
    "header.csv": csv_text(USER_HEADER),
    "nothing.csv": "",
    "d.csv.tmp": csv_text(USER_HEADER, user(9)),
}


def assert_users_loaded(spark, folders):
    tables = users.user_tables(spark, folders)
    assert_rows(
        tables.core.read(), [user(1, NEW, country="CA"), user(2, NEW, fname="Zoe")]
    )
    assert_rows(
        tables.invalid.read().select("file_name", "id", "failed_rules"),
        [
            ("a.csv", 3, "email"),
            ("b.csv", 4, "lname,email,country,subscription,updated"),
            ("c.csv", 1, "updated"),
        ],
    )
    assert_rows(
        tables.file_report(),
        [("a.csv", 3, 2, 1), ("b.csv", 3, 2, 1), ("c.csv", 2, 1, 1)],
    )
    assert list_file_names(folders.landing) == ["d.csv.tmp"]
    assert list_file_names(folders.archive) == [
        "a.csv",
        "b.csv",
        "c.csv",
        "header.csv",
        "nothing.csv",
    ]


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_user_files_are_merged_quarantined_and_archived(spark, lake, files_per_batch):
    folders = lake.folders("users")
    write_landing_files(folders.landing, USER_FILES)
    result = users.load_users_by_file(spark, folders, files_per_batch=files_per_batch)
    assert_users_loaded(spark, folders)
    partitions = {Path(file).parent.name for file in result.core.inputFiles()}
    assert partitions == {"country=CA", "country=US"}

    paths_before = sorted(Path(lake.root).rglob("*"))
    users.load_users_by_file(spark, folders)
    assert sorted(Path(lake.root).rglob("*")) == paths_before


@pytest.mark.parametrize("stop_at, written", [(0, True), (1, True), (1, False)])
def test_batch_failure_does_not_lose_or_duplicate_rows(spark, lake, stop_at, written):
    folders = lake.folders("users")
    files = list(USER_FILES.items())
    tables = users.user_tables(spark, folders)

    def failing_sink(batch_df, batch_id):
        if batch_id < stop_at or written:
            tables(batch_df, batch_id)
        if batch_id == stop_at:
            raise OSError("power cut")

    write_landing_files(folders.landing, dict(files[:2]))
    with pytest.raises(StreamingQueryException, match="power cut"):
        load_new_files(spark, folders, USER_SCHEMA, failing_sink, files_per_batch=1)
    assert list_file_names(folders.archive) == []
    write_landing_files(folders.landing, dict(files[2:]))
    users.load_users_by_file(spark, folders)
    assert_users_loaded(spark, folders)


def test_readers_see_no_duplicate_users_during_load(spark, lake):
    folders = lake.folders("users")
    users.merge_user_rows(make_df(spark, [user(1, OLD)], USER_SCHEMA), folders)
    write_landing_files(folders.landing, USER_FILES)
    load_new_files(
        spark,
        folders,
        USER_SCHEMA,
        users.user_tables(spark, folders),
        files_per_batch=2,
    )
    expected = [user(1, NEW, country="CA"), user(2, NEW, fname="Zoe")]
    assert_rows(read_table(spark, folders.versions), expected)
    assert_rows(CoreTables(spark, lake.core).users, [user(1, OLD)])
    users.load_users_by_file(spark, folders)
    assert_rows(CoreTables(spark, lake.core).users, expected)


@pytest.mark.parametrize("failing_target", ["b.csv", "processed"])
def test_load_resumes_after_file_move_failure(spark, lake, monkeypatch, failing_target):
    folders = lake.folders("users")
    original_move = FileSystem.move

    def failing_move(fs, source, target):
        if failing_target in target.removeprefix(lake.root):
            raise OSError("power cut")
        original_move(fs, source, target)

    write_landing_files(folders.landing, USER_FILES)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileSystem, "move", failing_move)
        users.load_users_by_file(spark, folders)
    users.load_users_by_file(spark, folders)
    assert_users_loaded(spark, folders)


def test_new_file_with_reused_name_is_loaded(spark, lake):
    folders = lake.folders("users")
    for user_id in (1, 2):
        write_landing_files(
            folders.landing, {"users.csv": csv_text(USER_HEADER, user(user_id))}
        )
        result = users.load_users_by_file(spark, folders)
    assert_rows(result.core, [user(1), user(2)])
    assert list_file_names(folders.archive) == ["users.csv", "users.csv"]


def test_file_with_old_modification_time_is_loaded(spark, lake):
    folders = lake.folders("users")
    write_landing_files(folders.landing, {"new.csv": csv_text(USER_HEADER, user(1))})
    users.load_users_by_file(spark, folders)
    write_landing_files(
        folders.landing, {"restored.csv": csv_text(USER_HEADER, user(2))}
    )
    os.utime(Path(folders.landing, "restored.csv"), (0, 0))
    assert_rows(users.load_users_by_file(spark, folders).core, [user(1), user(2)])


def test_rebuild_keeps_ties_and_overwrites_both_tables(spark, lake):
    folders = lake.folders("users")
    tied_rows = [
        user(1, NEW, categories=""),
        user(1, NEW, subscription="01", categories="a"),
    ]
    lines = [*tied_rows, tied_rows[0], user(1, OLD), (*user(2), "extra"), user("two")]
    write_landing_files(folders.landing, {"a.csv": csv_text(USER_HEADER, *lines)})
    for _ in range(2):
        result = users.rebuild_users(spark, folders)
    assert_rows(result.core, [*tied_rows, tied_rows[0]])
    assert_rows(result.invalid.select("failed_rules"), [("field_count",), ("id",)])
    assert list_file_names(folders.landing) == ["a.csv"]


@pytest.mark.parametrize("newcomers", [1, 20_000])
def test_load_after_rebuild_breaks_ties_regardless_of_batch_size(
    spark, lake, newcomers
):
    folders = lake.folders("users")
    tied_rows = [user(-1, categories="a"), user(-1, categories="b")]
    all_users_csv = csv_text(USER_HEADER, *tied_rows, *map(user, range(20_000)))
    write_landing_files(folders.landing, {"all.txt": all_users_csv})
    users.rebuild_users(spark, folders, "*.txt")
    write_landing_files(
        folders.landing,
        {"new.csv": csv_text(USER_HEADER, *map(user, range(newcomers)))},
    )
    assert_rows(
        users.load_users_by_file(spark, folders).core.filter("id < 0"), tied_rows[1:]
    )


def test_parquet_readers_see_no_duplicates_after_partition_change_and_failed_merge(
    spark, lake, monkeypatch
):
    folders = lake.folders("users")

    def load_file(file_name, *rows):
        write_landing_files(folders.landing, {file_name: csv_text(USER_HEADER, *rows)})
        users.load_users_by_file(spark, folders)

    def failing_read(table):
        return table.read_unmerged().filter("raise_error('out of disk') IS NULL")

    load_file("a.csv", user(1, OLD, country="UK"), user(2))
    load_file("_b.csv", user(1, NEW, country="CA"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="out of disk"):
        patch.setattr(VersionedTable, "read", failing_read)
        load_file("c.csv", user(3))
    assert_rows(
        spark.read.parquet(folders.core).select("id", "country"), [(1, "CA"), (2, "US")]
    )
    assert {path.name for path in Path(folders.core).glob("*/")} == {
        "country=CA",
        "country=US",
    }
    users.load_users_by_file(spark, folders)
    assert sorted(pq.read_table(folders.core)["id"].to_pylist()) == [1, 2, 3]


def test_merge_upserts_users_and_is_idempotent(spark, lake):
    folders = lake.folders("users")
    users.merge_user_rows(
        make_df(spark, [user(1, OLD, country="UK"), user(2, NEW)], USER_SCHEMA), folders
    )
    updates_df = make_df(
        spark,
        [user(1, NEW), user(2, OLD), user(3), user(None), user(None)],
        USER_SCHEMA,
    )
    assert_rows(
        users.merge_user_rows(updates_df, folders),
        [
            (*user(1, NEW), "updated", "UK"),
            (*user(2, NEW), "unchanged", "US"),
            (*user(3), "inserted", None),
        ],
    )
    assert_rows(
        users.merge_user_rows(updates_df, folders).select("action"),
        [("unchanged",)] * 3,
    )
    assert users.user_tables(spark, folders).invalid.read().count() == 2


def test_quarantined_users_are_replayed_under_relaxed_rules(spark, lake):
    folders = lake.folders("users")
    moved_user = user(1, NEW, country="DE")
    stale_user = user(2, OLD, country="DE")
    new_user = user(3, country="DE")
    rows = [
        user(1, OLD),
        user(2, NEW),
        moved_user,
        stale_user,
        new_user,
        user(4, country="DE", fname=""),
    ]
    users.merge_user_rows(make_df(spark, rows, USER_SCHEMA), folders)
    relaxed_rules = user_rules(["US", "DE"])
    changes_df = users.replay_rejected_users(spark, folders, relaxed_rules)
    assert_rows(
        changes_df, [(*moved_user, "updated", "US"), (*new_user, "inserted", None)]
    )
    tables = users.user_tables(spark, folders)
    assert_rows(tables.core.read(), [moved_user, user(2, NEW), new_user])
    assert_rows(tables.invalid.read().select("id", "failed_rules"), [(4, "fname")])
    assert_rows(users.replay_rejected_users(spark, folders, relaxed_rules), [])


def test_video_load_keeps_duplicates_and_reports_failed_rules(spark, lake):
    folders = lake.folders("videos")
    valid_rows = [
        make_video(1, created="4102444800"),
        make_video(2, created=" 7"),
        make_video(2, created=" 7"),
    ]
    lines = [*valid_rows, (*make_video(3), "extra"), "4,Cut off", VIDEO_HEADER]
    write_landing_files(folders.landing, {"a.csv": csv_text(VIDEO_HEADER, *lines)})
    for _ in range(2):
        result = load_videos(spark, folders)
    assert_rows(result.core, [*valid_rows, make_video(3)])
    assert_rows(
        result.invalid.select("file_name", "line", "failed_rules"),
        [
            ("a.csv", "4,Cut off", "url,creation_timestamp,creator_id,private"),
            ("a.csv", VIDEO_HEADER, "id,url,creation_timestamp,creator_id,private"),
        ],
    )


def test_video_url_prefix_is_configurable(spark, lake):
    folders = lake.folders("videos")
    matching_video = make_video(1, url="https://our-site.example/w?v=abcd")
    write_landing_files(
        folders.landing,
        {"a.csv": csv_text(VIDEO_HEADER, matching_video, make_video(2))},
    )
    rules = video_rules("https://our-site.example/w?v=")
    assert_rows(load_videos(spark, folders, rules=rules).core, [matching_video])


def test_videos_are_deduplicated_by_file_name_and_line_order_not_arrival_order(
    spark, lake
):
    folders = lake.folders("videos")
    b_csv = csv_text(
        VIDEO_HEADER,
        make_video(1, "Z"),
        make_video(1, "A"),
        make_video(1, private=None),
    )
    a_csv = csv_text(
        VIDEO_HEADER,
        make_video(2),
        make_video(2),
        make_video(2),
        make_video(1, "Stale"),
    )
    for files in ({"b.csv": b_csv}, {"a.csv": a_csv}):
        write_landing_files(folders.landing, files)
        result = load_videos_by_file(spark, folders)
    assert_rows(
        result.core.select(*VIDEO_SCHEMA.names), [make_video(1, "A"), make_video(2)]
    )
    assert (result.rows_read, result.rows_valid, result.invalid.count()) == (7, 6, 1)


@pytest.mark.parametrize("failing_table", ["counted_likes", "daily_likes"])
def test_daily_likes_count_late_rows_and_ignore_duplicates(
    spark, tmp_path, monkeypatch, failing_table
):
    output_dir = str(tmp_path)
    original_append = VersionedTable.append
    first_df = make_df(
        spark,
        [make_event("like", 10), make_event("like", 10), make_event("like", 86_400)],
        EVENT_SCHEMA,
    )
    second_df = make_df(
        spark,
        [make_event("like", 10), make_event("like", 11), make_event("like", 0)],
        EVENT_SCHEMA,
    )

    def failing_append(table, df, batch_id):
        if table.path.endswith(failing_table):
            raise OSError("power cut")
        return original_append(table, df, batch_id)

    refresh_daily_likes(first_df, output_dir, 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(VersionedTable, "append", failing_append)
        refresh_daily_likes(second_df, output_dir, 1)
    assert_rows(
        refresh_daily_likes(second_df, output_dir, 1), [(0, 1, 2, 1), (86_400, 1, 1, 0)]
    )
    assert_rows(
        refresh_daily_likes(second_df, output_dir, 2), [(0, 1, 2, 0), (86_400, 1, 1, 0)]
    )


def test_daily_likes_refresh_does_not_scan_unaffected_weeks(spark, tmp_path):
    refresh_daily_likes(
        make_df(spark, [make_event("like", 10)], EVENT_SCHEMA), str(tmp_path), 0
    )
    corrupt_parquet_files(tmp_path / "counted_likes")
    daily_df = refresh_daily_likes(
        make_df(spark, [make_event("like", 864_000)], EVENT_SCHEMA), str(tmp_path), 1
    )
    assert_rows(daily_df, [(0, 1, 1, 0), (864_000, 1, 1, 1)])


def test_daily_likes_bytes_read_do_not_grow_with_load_history(spark, tmp_path):
    bytes_per_load = []
    for load_no in range(31):
        likes = [make_event("like", load_no * WEEK + 1, user=n) for n in range(50)]
        bytes_before = bytes_read(spark)
        daily_df = refresh_daily_likes(
            make_df(spark, likes, EVENT_SCHEMA), str(tmp_path), load_no
        )
        bytes_per_load.append(bytes_read(spark) - bytes_before)
    assert 0 < bytes_per_load[30] <= 1.2 * bytes_per_load[3]
    assert_rows(
        daily_df, [(week * WEEK, 1, 50, 50 * (week == 30)) for week in range(31)]
    )

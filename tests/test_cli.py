"""Smoke tests that run each CLI subcommand on a few rows."""

import json

import pytest

from reelmill import cli
from reelmill.plans.lake import CoreTables
from reelmill.schemas import DELIVERED_EVENT_SCHEMA, EVENT_SCHEMA, USER_SCHEMA
from reelmill.storage.tables import read_table
from tests.support import (
    USER_HEADER,
    VIDEO_HEADER,
    with_received_at,
    assert_rows,
    csv_text,
    make_event,
    make_df,
    write_landing_files,
    user,
    make_video,
    write_delivery,
)

LIKE_EVENT = make_event("like", 5)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "session_builder", lambda name: spark.builder)


@pytest.fixture
def core(spark, lake):
    return CoreTables(spark, lake.core)


@pytest.fixture
def feed(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    make_df(
        spark, with_received_at([LIKE_EVENT, LIKE_EVENT]), DELIVERED_EVENT_SCHEMA
    ).write.parquet(feed_dir)
    return feed_dir


@pytest.mark.parametrize("command", ["users", "rebuild-users"])
def test_users_are_loaded_replayed_and_merged(
    spark, lake, core, tmp_path, capsys, command
):
    us_user = user(1, categories="a")
    de_user = user(2, country="DE", categories="a")
    write_landing_files(
        lake.folders("users").landing,
        {"a.csv": csv_text(USER_HEADER, us_user, de_user)},
    )
    cli.main([command, lake.root])
    assert_rows(core.users, [us_user])

    cli.main(["replay-users", lake.root, "--countries", "US", "DE"])
    make_df(spark, [user(3)], USER_SCHEMA).write.parquet(str(tmp_path / "changes"))
    cli.main(["merge-users", lake.root, str(tmp_path / "changes")])
    assert_rows(core.users, [us_user, de_user, user(3)])

    capsys.readouterr()
    cli.main(["superseded", lake.folders("users").versions])
    old_versions = capsys.readouterr().out.split()
    assert old_versions
    assert not any(
        f"{version}/" in file
        for version in old_versions
        for file in core.users.inputFiles()
    )


@pytest.mark.parametrize("command", ["videos", "video-edits"])
def test_video_loads_populate_core_table(lake, core, command):
    write_landing_files(
        lake.folders("videos").landing,
        {"a.csv": csv_text(VIDEO_HEADER, make_video(1), "2")},
    )
    cli.main([command, lake.root])
    assert_rows(core.videos, [make_video(1)])


@pytest.mark.parametrize(
    "command",
    ["events", "new-events", "event-lines", "event-feed", "load --new-events-only"],
)
def test_event_loads_are_idempotent(lake, core, command):
    write_landing_files(
        lake.folders("events").landing,
        {"a.jsonl": json.dumps(dict(zip(EVENT_SCHEMA.names, LIKE_EVENT)))},
    )
    for _ in range(2):
        cli.main([*command.split(), lake.root])
    assert_rows(core.events, [LIKE_EVENT])


def test_report_writes_output(spark, tmp_path):
    data_dir = write_delivery(tmp_path, events=with_received_at([LIKE_EVENT]))
    output_dir = str(tmp_path / "report")
    cli.main(["report", "daily_activity", data_dir, output_dir])
    assert_rows(
        spark.read.parquet(output_dir), [(0, "like", 1, 1, 1), (0, "all", 1, 1, 1)]
    )


def test_report_applies_site_validation_rules(spark, tmp_path):
    site_video = make_video(1, url="https://our-site.example/abcd")
    data_dir = write_delivery(
        tmp_path,
        videos=with_received_at([site_video]),
        events=with_received_at([LIKE_EVENT]),
    )
    output_dir = str(tmp_path / "report")
    cli.main(
        [
            "report",
            "video_engagement",
            data_dir,
            output_dir,
            "--url-prefix",
            site_video[2][:-4],
        ]
    )
    assert_rows(spark.read.parquet(output_dir).select("video_id", "likes"), [(1, 1)])


def test_compact_report_and_erase_run_on_loaded_tables(spark, lake, core, tmp_path):
    site_video = make_video(1, url="https://our-site.example/abcd")
    output_dir = str(tmp_path / "report")
    write_landing_files(
        lake.folders("videos").landing, {"a.csv": csv_text(VIDEO_HEADER, site_video)}
    )
    write_landing_files(
        lake.folders("events").landing,
        {"a.jsonl": json.dumps(dict(zip(EVENT_SCHEMA.names, LIKE_EVENT)))},
    )
    cli.main(
        ["load", lake.root, "--new-events-only", "--url-prefix", site_video[2][:-4]]
    )
    cli.main(["compact-events", lake.root])
    cli.main(["report", "creator_stats", lake.root, output_dir, "--loaded"])
    assert_rows(spark.read.parquet(output_dir).select("creator_id", "likes"), [(1, 1)])
    cli.main(["erase-users", lake.root, output_dir])
    assert core.events.isEmpty() and core.videos.isEmpty()


def test_daily_likes_are_stored_compacted_and_exported(spark, lake, feed):
    cli.main(["daily-likes", feed, lake.marts, "0"])
    cli.main(["compact", f"{lake.marts}/daily_likes"])
    cli.main(["export", f"{lake.marts}/daily_likes", f"{lake.root}/export"])
    assert_rows(spark.read.parquet(f"{lake.root}/export"), [(0, 1, 1)])


def test_stream_reads_core_tables(spark, lake, feed):
    write_landing_files(
        lake.folders("users").landing, {"a.csv": csv_text(USER_HEADER, user(1))}
    )
    write_landing_files(
        lake.folders("videos").landing, {"a.csv": csv_text(VIDEO_HEADER, make_video(1))}
    )
    cli.main(["load", lake.root])
    cli.main(["stream", "user_stats", feed, lake.marts, "--data-dir", lake.root])
    published_df = read_table(spark, f"{lake.marts}/user_stats")
    assert_rows(published_df, [(1, "Ida", "Voss", 2, 0)])

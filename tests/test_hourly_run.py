"""End-to-end tests from raw files to marts, on a dataset small enough to verify by hand."""

import json
from pathlib import Path

import pytest

from reelmill import cli
from reelmill.plans import hourly
from reelmill.schemas import EVENT_SCHEMA
from tests.support import (
    USER_HEADER,
    VIDEO_HEADER,
    assert_rows,
    csv_text,
    make_event,
    write_landing_files,
    user,
    make_video,
)

EVENTS = [
    make_event("created", 100, ["kites", "wind"]),
    make_event("like", 100, user=2),
    make_event("like", 150),
    make_event("commented", 170, comment="}"),
    make_event("commented", 175),
    make_event("add_tags", 200, ["beach"]),
    make_event("remove_tags", 300, ["wind"]),
    make_event("like", 300, user=2),
    make_event("like", 400, user=3),
    make_event("like", 500, video=2),
    make_event("shared", 600),
]
EXPECTED_RECONCILIATION = [
    ("users", 4, 1, 1, 2),
    ("videos", 3, 1, 0, 2),
    ("events", 12, 1, 0, 11),
]


@pytest.fixture
def site(lake):
    """Populate the landing directories. The second event file duplicates a like from the first."""
    records = [dict(zip(EVENT_SCHEMA.names, row)) for row in EVENTS]
    users = [user(1), user(1), user(2, fname="Noor"), user(3, None)]
    videos = [make_video(1), make_video(2, private=1), make_video(3, private=None)]
    write_landing_files(
        lake.folders("users").landing, {"a.csv": csv_text(USER_HEADER, *users)}
    )
    write_landing_files(
        lake.folders("videos").landing, {"a.csv": csv_text(VIDEO_HEADER, *videos)}
    )
    write_landing_files(
        lake.folders("events").landing,
        {
            "a.jsonl": "".join(json.dumps(record, indent=1) for record in records),
            "b.jsonl": json.dumps({"events": [records[2]]}),
        },
    )
    return lake


def test_pipeline_builds_all_marts_from_raw_files(spark, site):
    marts = hourly.run_pipeline(spark, site.root)
    assert_rows(marts["top_liked_videos"], [(1, 5), (2, 1)])
    assert_rows(marts["average_like_comment_time_difference"], [(1, 1, -22.5)])
    assert_rows(
        marts["user_stats"], [(1, "Ida", "Voss", 2, 2), (2, "Noor", "Voss", 2, 0)]
    )
    rows_in_stored_order = [tuple(row) for row in marts["likes_by_category"].collect()]
    assert rows_in_stored_order == [("kites", 6), ("wind", 5), ("beach", 3)]


def test_cli_applies_deduplicate_and_credit_per_like_flags(spark, site, monkeypatch):
    monkeypatch.setattr(cli, "session_builder", lambda name: spark.builder)
    cli.main(["run", site.root, "--deduplicate", "--credit-per-like"])
    assert_rows(spark.read.parquet(f"{site.marts}/top_liked_videos"), [(1, 4), (2, 1)])
    by_category_df = spark.read.parquet(f"{site.marts}/likes_by_category")
    assert_rows(by_category_df, [("kites", 3), ("wind", 2), ("beach", 2)])


def test_loads_are_idempotent_across_retries_and_reruns(spark, site, monkeypatch):
    original_load = hourly.load_users_by_file
    attempts = []

    def fail_once_after_load(*args, **kwargs):
        attempts.append(original_load(*args, **kwargs))
        if len(attempts) == 1:
            raise OSError("power cut")
        return attempts[-1]

    monkeypatch.setattr(hourly, "load_users_by_file", fail_once_after_load)
    for _ in range(2):
        assert_rows(
            hourly.reconcile_row_counts(
                hourly.run_loads(spark, site.root, retry_delay=0)
            ),
            EXPECTED_RECONCILIATION,
        )
    assert len(attempts) == 3


def test_pipeline_aborts_when_load_fails_twice(spark, site, monkeypatch):
    attempts = []

    def always_fail(*args, **kwargs):
        attempts.append(args)
        raise OSError("power cut")

    monkeypatch.setattr(hourly, "load_videos", always_fail)
    with pytest.raises(OSError, match="power cut"):
        hourly.run_pipeline(spark, site.root, retry_delay=0)
    assert len(attempts) == 2
    assert [table.name for table in Path(site.core).iterdir()] == ["users"]
    assert not Path(site.marts).exists()


def test_empty_landing_dirs_produce_zero_counts_and_empty_marts(spark, lake):
    zero_counts = [(dataset, 0, 0, 0, 0) for dataset in ("users", "videos", "events")]
    assert_rows(
        hourly.reconcile_row_counts(hourly.run_loads(spark, lake.root, retry_delay=0)),
        zero_counts,
    )
    marts = hourly.run_pipeline(spark, lake.root, retry_delay=0)
    assert [mart.count() for mart in marts.values()] == [0, 0, 0, 0]

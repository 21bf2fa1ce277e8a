"""Test physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from reelmill.analytics import marts, queries
from reelmill.domain.tag_log import TagLog
from reelmill.sources.delivery import Delivery
from reelmill.sources.json_events import parse_and_validate_events, read_json_lines
from reelmill.sources.json_records import read_json_records
from tests.support import write_landing_files


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_top_liked_videos_uses_pushdown_and_avoids_global_sort(
    spark, site_dir, plan_of
):
    plan = plan_of(marts.top_liked_videos(Delivery(spark, site_dir).events))
    assert "EqualTo(event,like)" in plan and "TakeOrderedAndProject" in plan
    assert not re.search(r"ReadSchema:.*(comment|tags|received_at)", plan)


def test_average_time_difference_uses_one_shuffle_and_no_join(spark, site_dir, plan_of):
    plan = plan_of(
        marts.average_like_comment_time_difference(Delivery(spark, site_dir).events)
    )
    assert "Join" not in plan and plan.count(") Exchange") == 1


def test_weighted_credits_use_one_shuffle_and_no_join(spark, site_dir, plan_of):
    plan = plan_of(TagLog(Delivery(spark, site_dir).events).weighted_credits())
    assert "Join" not in plan and plan.count(") Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [
        queries.tag_periods,
        queries.video_tag_history,
        queries.user_history,
        queries.user_sessions,
        queries.nearest_like_per_comment,
    ],
)
def test_history_queries_use_one_shuffle_without_hot_keys(
    spark, site_dir, plan_of, query
):
    assert plan_of(query(spark, site_dir)).count(") Exchange") == 1


def test_rankings_apply_partial_limit_before_shuffle(spark, site_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        queries.top_videos_per_tag(spark, site_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.tags_at_like,
        queries.tag_cooccurrence,
        queries.nearest_like_per_comment,
        queries.activity_by_subscription,
        queries.also_liked_videos,
    ],
)
@pytest.mark.usefixtures("everything_hot")
def test_reports_use_only_equi_joins_and_no_python_udfs(
    spark, awkward_dir, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow", plan_of(query(spark, awkward_dir))
    )


def test_event_files_are_parsed_without_shuffle(spark, tmp_path, plan_of):
    write_landing_files(tmp_path, {"a.jsonl": "{}"})
    assert "Exchange" not in plan_of(
        parse_and_validate_events(read_json_records(spark, str(tmp_path)))
    )
    json_lines_plan = plan_of(
        parse_and_validate_events(read_json_lines(spark.read, str(tmp_path)))
    )
    assert not re.search("Exchange|Python|Arrow", json_lines_plan)
    assert json_lines_plan.count("parseJson") == 1

"""Tests for matching comments to the nearest like at scale and under skew, on synthetic users."""

from collections import Counter

import pytest

from reelmill.analytics.engagement import nearest_like_per_comment
from reelmill.schemas import EVENT_SCHEMA
from tests.support import assert_rows, make_event, make_df, rows_per_partition


@pytest.mark.parametrize("users", [500, 2_000])
def test_task_size_is_bounded_as_comment_count_grows(spark, task_rows, users):
    history = [("like", 100), ("commented", 150), ("like", 200)]
    events = [
        make_event(event_type, ts, user=id)
        for id in range(users)
        for event_type, ts in history
    ]
    matched_df = nearest_like_per_comment(make_df(spark, events, EVENT_SCHEMA))
    rows = matched_df.selectExpr("*", "spark_partition_id() AS task").collect()

    assert sorted(row[:-1] for row in rows) == [
        (id, 1, 150, 100, -50) for id in range(users)
    ]
    assert (
        len(history) * max(Counter(row.task for row in rows).values()) <= 2 * task_rows
    )


@pytest.mark.parametrize("comments", [2_000, 4_000])
def test_task_size_is_bounded_for_skewed_user_video_key(spark, task_rows, comments):
    like_times = [1_000 * n for n in range(1, comments + 2)]
    events = [make_event("like", ts) for ts in like_times]
    events += [make_event("commented", ts + 600) for ts in like_times[:-1]]
    events += [events[-1]] * 1_000 + [make_event("commented", 100, user=2)]
    matched_df = nearest_like_per_comment(make_df(spark, events, EVENT_SCHEMA))

    expected = [(1, 1, ts + 600, ts + 1_000, 400) for ts in like_times[:-1]]
    assert_rows(matched_df, [*expected, (2, 1, 100, None, None)])
    assert max(rows_per_partition(matched_df)) <= 2 * task_rows

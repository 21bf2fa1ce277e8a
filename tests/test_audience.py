"""Tests for sessionization at scale and under skew, using synthetic users."""

from collections import Counter

import pytest

from reelmill.analytics.audience import user_sessions
from reelmill.schemas import EVENT_SCHEMA
from tests.support import assert_rows, make_event, make_df, rows_per_partition


@pytest.mark.parametrize("users", [500, 2_000])
def test_task_size_is_bounded_as_user_count_grows(spark, task_rows, users):
    history = [("like", 100), ("commented", 1_900), ("like", 3_701)]
    events = [
        make_event(event_type, ts, user=id)
        for id in range(users)
        for event_type, ts in history
    ]
    sessions_df = user_sessions(make_df(spark, events, EVENT_SCHEMA))
    rows = sessions_df.selectExpr("*", "spark_partition_id() AS task").collect()

    expected_sessions = [(100, 1_900, 2, 1, 1, 1), (3_701, 3_701, 1, 1, 0, 1)]
    expected = [(id, *session) for id in range(users) for session in expected_sessions]
    assert sorted(row[:-1] for row in rows) == expected
    events_per_task = Counter(row.task for row in rows for _ in range(row.events))
    assert max(events_per_task.values()) <= 2 * task_rows


@pytest.mark.parametrize("videos", [2_000, 4_000])
def test_task_size_is_bounded_for_skewed_user(spark, task_rows, videos):
    start_times = {"like": 100, "commented": 1_000_000}
    events = [
        make_event(event_type, start + 10 * id, video=id)
        for event_type, start in start_times.items()
        for id in range(videos)
    ]
    events += [events[0]] * 1_000 + [make_event("like", 100, user=2)]
    sessions_df = user_sessions(make_df(spark, events, EVENT_SCHEMA))

    duration = 10 * (videos - 1)
    like_session = (1, 100, 100 + duration, videos + 1_000, videos + 1_000, 0, videos)
    comment_session = (1, 1_000_000, 1_000_000 + duration, videos, 0, videos, videos)
    assert_rows(sessions_df, [like_session, comment_session, (2, 100, 100, 1, 1, 0, 1)])
    assert max(rows_per_partition(sessions_df)) <= 2 * task_rows

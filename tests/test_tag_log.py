"""Test TagLog's attribution of likes to tags against a brute-force log replay for each like."""

from collections import Counter
from random import Random

import pytest

from reelmill.domain.tag_log import TagLog
from reelmill.functions.time import DAY, WEEK
from reelmill.operators.skew import HotKeys
from reelmill.schemas import EVENT_SCHEMA
from tests.support import assert_rows, make_event, make_df, collect_row_multiset

pytestmark = pytest.mark.usefixtures("everything_hot")

BURST = 5_000_000


@pytest.fixture(scope="module")
def events():
    """Return a long event history for one video.

    Includes many duplicates and a burst of likes in the same second as tag edits.
    """
    rng = Random(0)

    def make_tag_edit(time):
        tags = rng.choice([None, *[",".join(rng.choices("abcdef", k=2))] * 9])
        return make_event(
            rng.choice(["created", "add_tags", "remove_tags"]), time, tags
        )

    times = [*range(1_000_000, 9_000_000, 50_000), 1, 2**62]
    return [
        *[make_tag_edit(rng.choice(times)) for _ in range(200)],
        *[make_tag_edit(BURST) for _ in range(5)] * 20,
        *[
            make_event("like", rng.choice(times), user=rng.randrange(9))
            for _ in range(300)
        ],
        *[make_event("like", BURST, user=user_id) for user_id in range(600)],
        *[make_event("like", BURST + 1)] * 600,
    ]


def distinct_likes(events):
    return {
        (user_id, time)
        for user_id, _, event_type, time, *_ in events
        if event_type == "like"
    }


def get_tag_edits_before(events, cutoff_time):
    """Return (time, is_removal, tags) for each tag event before the cutoff, in replay order."""
    return sorted(
        (time, event_type == "remove_tags", tags.split(",") if tags else [])
        for _, _, event_type, time, tags, _ in events
        if event_type != "like" and time < cutoff_time
    )


def get_active_tags_before(events, cutoff_time):
    removed_by_tag = {
        tag: is_removal
        for _, is_removal, tags in get_tag_edits_before(events, cutoff_time)
        for tag in tags
    }
    return sorted(tag for tag, is_removed in removed_by_tag.items() if not is_removed)


@pytest.fixture(params=["whole", "in slices"])
def log(request, spark, events):
    no_hot_keys = HotKeys(("video_id",), {})
    return TagLog(
        make_df(spark, events, EVENT_SCHEMA),
        no_hot_keys if request.param == "whole" else None,
    )


def test_unweighted_and_weighted_credits_match_brute_force(log, events):
    likes_by_time = Counter(time for _, time in distinct_likes(events))
    unweighted, weighted = Counter(), Counter()
    for time, like_count in likes_by_time.items():
        unweighted.update(
            dict.fromkeys(get_active_tags_before(events, time), like_count)
        )
    for edit_time, *_ in get_tag_edits_before(events, max(likes_by_time)):
        later_likes = sum(
            like_count for time, like_count in likes_by_time.items() if time > edit_time
        )
        weighted.update(
            dict.fromkeys(get_active_tags_before(events, edit_time + 1), later_likes)
        )
    assert_rows(log.credits().groupBy("tag").sum("likes"), unweighted.items())
    assert_rows(log.weighted_credits().groupBy("tag").sum("likes"), weighted.items())


def test_weekly_credits_match_brute_force(log, events):
    expected = Counter(
        (tag, time - (time + 3 * DAY) % WEEK)
        for _, time in distinct_likes(events)
        for tag in get_active_tags_before(events, time)
    )
    weekly_df = log.weekly_credits().groupBy("tag", "week_start").sum("likes")
    assert_rows(weekly_df, [(*key, like_count) for key, like_count in expected.items()])


def test_likes_with_tags_uses_only_strictly_earlier_tag_events(log, events):
    tags_expr = "concat_ws(',', tags)"
    result_df = log.likes_with_tags().selectExpr(
        "user_id", "timestamp", "earlier_tag_events", tags_expr
    )
    expected = [
        (
            user_id,
            time,
            len(get_tag_edits_before(events, time)),
            ",".join(get_active_tags_before(events, time)),
        )
        for user_id, time in distinct_likes(events)
    ]
    assert_rows(result_df, expected)


def test_single_second_burst_is_spread_across_partitions(spark, events):
    likes_df = TagLog(make_df(spark, events, EVENT_SCHEMA)).likes_with_tags()
    partition_sizes = collect_row_multiset(
        likes_df.filter(f"timestamp = {BURST}").selectExpr("spark_partition_id()")
    )
    assert max(partition_sizes.values()) < 0.4 * partition_sizes.total()

"""Tests that synthetic abusive accounts are detected among a site's normal accounts."""

from random import Random

import pyarrow.parquet as pq

from reelmill.analytics.abuse import suspicious_like_activity
from reelmill.schemas import EVENT_SCHEMA, USER_SCHEMA
from reelmill.sources.delivery import Delivery
from reelmill.storage.scratch import Scratch
from tests.support import make_event, make_df, user

MIDNIGHT = 1_706_745_600


def likes(user_id, videos, offset_fn):
    """Build one like event per video, the nth at `offset_fn(n)` seconds after midnight."""
    return [
        make_event("like", MIDNIGHT + offset_fn(n), user=user_id, video=video_id)
        for n, video_id in enumerate(videos)
    ]


def unhurried(n):
    return n * n * 977


def test_flags_each_abuse_pattern_with_few_false_positives(spark, site_dir):
    injected_events = [
        *likes(-1, range(12), lambda n: n * n // 3),
        *likes(-2, range(120), lambda n: n * 300 + n * n),
        *likes(-3, [5] * 30, unhurried),
        *likes(-4, range(15), lambda n: n * 600),
        *[like for id in (-5, -6, -7) for like in likes(id, range(20, 25), unhurried)],
        *likes(-8, range(30, 36), unhurried),
        *likes(-9, range(30, 36), lambda n: 500_000 + unhurried(n)),
        *likes(-10, range(40, 65), unhurried),
        *likes(-11, range(70, 78), unhurried) * 30,
        *likes(-12, range(80, 105), unhurried),
    ]
    profiles = [user(id) for id in (-1, -2, -3, -4, -5, -6, -7, -11)] + [
        user(-12, country="DE")
    ]
    profiles += [
        user(-8, email="twin@mail.example"),
        user(-9, email="Twin@mail.example"),
    ]
    delivery = Delivery(spark, site_dir)
    flagged = suspicious_like_activity(
        delivery.user_rows.select(*USER_SCHEMA.names).union(
            make_df(spark, profiles, USER_SCHEMA)
        ),
        delivery.events.select(*EVENT_SCHEMA.names).union(
            make_df(spark, injected_events, EVENT_SCHEMA)
        ),
    ).collect()

    assert {
        row.user_id: (row.reasons, row.ring_id) for row in flagged if row.user_id < 0
    } == {
        -1: ("burst", None),
        -2: ("volume", None),
        -3: ("repeat", None),
        -4: ("clockwork", None),
        **dict.fromkeys((-5, -6, -7), ("lockstep", -7)),
        **dict.fromkeys((-8, -9), ("shared_address", -9)),
        -10: ("no_profile", None),
    }
    assert sum(row.user_id >= 0 for row in flagged) < 0.05 * delivery.users.count()


def test_detects_rings_despite_decoy_likes_and_ignores_flash_crowd(spark, site_dir):
    rng, injected_events = Random(1), []
    rings = {range(-50, 0): range(100, 108), range(-1_400, -1_000): range(200, 208)}
    for user_ids, videos in rings.items():
        for id in user_ids:
            coordinated_likes = likes(
                id, videos, lambda n: unhurried(n) + rng.randrange(300)
            )
            decoy_likes = likes(
                id, rng.sample(range(900), 5), lambda n: rng.randrange(86_400)
            )
            injected_events += rng.sample(coordinated_likes, 7) + decoy_likes
    for id in range(-4_000, -2_000):
        injected_events += likes(id, [300], lambda n: rng.randrange(600))
        injected_events += likes(
            id, rng.sample(range(900), 5), lambda n: rng.randrange(86_400)
        )

    delivery = Delivery(spark, site_dir)
    events_df = delivery.events.select(*EVENT_SCHEMA.names).union(
        make_df(spark, injected_events, EVENT_SCHEMA)
    )
    result = suspicious_like_activity(delivery.user_rows, events_df).filter(
        "reasons LIKE '%lockstep%'"
    )
    flagged = {row.user_id for row in result.collect()}
    ring_members = set().union(*rings)
    assert len(flagged & ring_members) >= 0.98 * max(len(flagged), len(ring_members))


def test_detects_all_ring_members_on_hot_videos(spark):
    # Make videos 0-4 hot keys: the first 1,000 users like video 0, the next video 1, and so on.
    events = [
        make_event("like", MIDNIGHT, user=id, video=id // 1_000) for id in range(5_000)
    ]
    rings = {
        range(-3, 0): [0, 10, 11, 12],
        range(-13, -10): [1, 2, 3, 4],
        range(-30, -20): [0, 1, 20, 21],
        range(-400, -100): [30, 31, 32, 33],
    }
    below_threshold = {range(-43, -40): [0, 1, 40], range(-53, -50): [1, 2, 3]}
    for user_ids, videos in (rings | below_threshold).items():
        for id in user_ids:
            decoy_video = 1_000 - id
            events += likes(id, [*videos, decoy_video], lambda n: n * n)

    result = suspicious_like_activity(
        make_df(spark, [user(0)], USER_SCHEMA), make_df(spark, events, EVENT_SCHEMA)
    )
    expected = {
        id: ("lockstep", min(user_ids)) for user_ids in rings for id in user_ids
    }
    assert {
        row.user_id: (row.reasons, row.ring_id) for row in result.collect()
    } == expected


def test_task_size_is_bounded_with_many_likes(spark, task_rows, monkeypatch):
    original_save, rows_per_task = Scratch.save, []

    def spy_save(*args, **kwargs):
        saved = original_save(*args, **kwargs)
        rows_per_task.extend(
            pq.read_metadata(file).num_rows for file in saved.rows.inputFiles()
        )
        return saved

    monkeypatch.setattr(Scratch, "save", spy_save)
    # Accounts are paired up to share three videos, one below the threshold for a link.
    videos_by_user = {id: range(id // 2 * 3, id // 2 * 3 + 3) for id in range(1_500)}
    videos_by_user |= dict.fromkeys((-3, -2, -1), range(-4, 0))
    events = [
        like
        for id, videos in videos_by_user.items()
        for like in likes(id, videos, unhurried)
    ]
    events += likes(-4, [-5] * 30, unhurried)

    result = suspicious_like_activity(
        make_df(spark, [user(-4)], USER_SCHEMA), make_df(spark, events, EVENT_SCHEMA)
    )
    expected = {-4: ("repeat", None), **dict.fromkeys((-3, -2, -1), ("lockstep", -3))}
    assert {
        row.user_id: (row.reasons, row.ring_id) for row in result.collect()
    } == expected
    assert max(rows_per_task) <= 3 * task_rows

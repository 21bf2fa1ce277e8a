"""Tests that synthetic accounts form the same connected components as an all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from reelmill.analytics import gatherings
from tests.support import collect_row_multiset

VISIT_SCHEMA = (
    "user_id bigint, gathering struct<accounts: bigint, video_id: bigint, slot: bigint>"
)


def groups(edges):
    component_by_node = {}
    for a, b in edges:
        merged = frozenset({a, b}).union(
            component_by_node.get(a, ()), component_by_node.get(b, ())
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("crowd", [0, 30, 1_000])
def test_components_are_independent_of_hot_bucket_threshold(
    spark, everything_hot, monkeypatch, crowd
):
    # Shrink the bitmask so that many hot (video, slot) buckets collide on the same bit.
    monkeypatch.setattr(gatherings, "_MASK_WORDS", 1)
    rng, buckets_by_user = Random(3), {}
    for id in range(400):
        likes = [
            (rng.randrange(20), rng.randrange(6)) for _ in range(rng.randint(2, 10))
        ]
        buckets_by_user[id] = {
            (video, slot - lag) for video, slot in likes for lag in (0, 1)
        }
    bucket_sizes = Counter(
        bucket for buckets in buckets_by_user.values() for bucket in buckets
    )
    visits = [
        (id, (bucket_sizes[bucket], *bucket))
        for id, buckets in buckets_by_user.items()
        for bucket in buckets
    ]
    expected = groups(
        (a, b)
        for a, b in combinations(buckets_by_user, 2)
        if len({video for video, _ in buckets_by_user[a] & buckets_by_user[b]}) >= 4
    )
    assert len(expected) > 5
    edges_df = gatherings.build_cooccurrence_links(
        spark.createDataFrame(visits, VISIT_SCHEMA), 4, crowd
    )
    assert groups(collect_row_multiset(edges_df)) == expected

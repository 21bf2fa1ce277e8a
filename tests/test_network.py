"""Tests comparing PageRank, k-core and related videos with Python and SQL references."""

from collections import Counter

import pytest

from reelmill.analytics import queries
from reelmill.sql_definitions import get_sql_definition
from tests import brute_force
from tests.support import ask, assert_matches_sql, assert_rows


@pytest.mark.usefixtures("task_rows")
def test_related_videos_match_sql_when_pairs_span_many_tasks(spark, data_dir):
    query = queries.also_liked_videos
    assert_matches_sql(query(spark, data_dir), data_dir, get_sql_definition(query))


def test_creator_influence_matches_brute_force_page_rank(spark, data_dir):
    edges = ask(
        data_dir,
        """SELECT DISTINCT user_id, creator_id FROM like_rows JOIN valid_videos ON id = video_id
           WHERE user_id <> creator_id""",
    )
    scores = brute_force.page_rank(edges)
    fan_counts = Counter(creator for _, creator in edges)
    rows = queries.creator_influence(spark, data_dir).collect()
    assert sorted((row.user_id, row.fans) for row in rows) == sorted(
        (u, fan_counts[u]) for u in scores
    )
    assert {row.user_id: row.score for row in rows} == pytest.approx(scores, rel=1e-12)
    assert sum(row.score for row in rows) == pytest.approx(1)


def test_core_audience_matches_brute_force_k_core(spark, data_dir):
    liker_pairs = ask(data_dir, "FROM liker_pairs")
    edges = [
        (("user", user_id), ("video", video_id)) for user_id, video_id in liker_pairs
    ]
    core_degrees = brute_force.k_core(edges, 5)
    assert core_degrees
    expected = [(*node, degree) for node, degree in core_degrees.items()]
    assert_rows(queries.core_audience(spark, data_dir), expected)

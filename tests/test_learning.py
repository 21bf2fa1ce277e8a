"""Tests for model quality on held-out data and handling of edge-case inputs."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from reelmill.learning import (
    queries,
    recommendations,
    segments,
    subscriptions,
    tag_suggestions,
)
from reelmill.schemas import EVENT_SCHEMA, USER_SCHEMA, VIDEO_SCHEMA
from tests.brute_force import group_values_by_key
from tests.support import ask, assert_rows, make_event, make_df, user, make_video

CUTOFF = queries.BACKTEST_CUTOFF


def collect_ranked_lists(df):
    """Validate ranks and scores, then return each key's items in rank order."""
    entries_by_key = defaultdict(list)
    for key, rank, item, score in sorted(df.collect()):
        entries_by_key[key].append((rank, item, score))
    ranked_lists = {}
    for key, entries in entries_by_key.items():
        ranks, items, scores = zip(*entries)
        assert ranks == tuple(range(1, len(set(items)) + 1))
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
        ranked_lists[key] = list(items)
    return ranked_lists


def sort_elements_by_frequency(item_sets):
    counts = Counter(item for items in item_sets for item in items)
    return sorted(counts, key=lambda item: (-counts[item], item))


def test_recommendations_fill_top_k_with_unseen_videos_and_beat_popularity_baseline(
    spark, data_dir, site_dir
):
    likes_sql = "SELECT user_id, video_id FROM like_rows WHERE timestamp"
    train_likes = group_values_by_key(ask(data_dir, f"{likes_sql} < {CUTOFF}"))
    test_likes = group_values_by_key(ask(data_dir, f"{likes_sql} >= {CUTOFF}"))
    popular_videos = sort_elements_by_frequency(train_likes.values())
    ranked_lists = collect_ranked_lists(queries.recommend_videos(spark, data_dir))
    assert ranked_lists.keys() <= train_likes.keys()
    hits = baseline_hits = 0
    for user_id, liked in train_likes.items():
        unseen = [v for v in popular_videos if v not in liked]
        recommended = ranked_lists.get(user_id, [])
        assert set(recommended) <= set(unseen) and len(recommended) == min(
            10, len(unseen)
        )
        hits += bool(test_likes[user_id] & set(recommended))
        baseline_hits += bool(test_likes[user_id] & set(unseen[:10]))
    if data_dir == site_dir:
        assert hits > 1.5 * baseline_hits > 0


def test_recommendation_scores_match_exhaustive_top_k(spark, data_dir):
    settings = recommendations.Settings()
    global_tag = ","
    top_scores = ask(
        data_dir,
        f"""WITH past AS (
            SELECT user_id, video_id,
                pow(0.5, ({CUTOFF} - min(timestamp)) / {settings.half_life}) + 1e-6 AS weight
            FROM like_rows WHERE timestamp < {CUTOFF} GROUP BY ALL),
        carried AS (
            SELECT video_id, tag, count(*) OVER (PARTITION BY tag) AS videos
            FROM tag_mentions WHERE timestamp < {CUTOFF}
            GROUP BY video_id, tag HAVING max(added) > max(removed)),
        topics AS (
            SELECT video_id, first(tag ORDER BY videos DESC, tag) AS tag FROM carried GROUP BY ALL),
        typical AS (
            SELECT user_id, tag,
                count(*) * ln((SELECT count(DISTINCT user_id) + 1 FROM past)
                    / count(*) OVER (PARTITION BY tag)) AS affinity
            FROM past JOIN topics USING (video_id) GROUP BY user_id, tag),
        members AS (
            SELECT user_id, tag, affinity / sum(affinity) OVER (PARTITION BY user_id) AS membership
            FROM (FROM typical QUALIFY {settings.communities_per_user}
                >= row_number() OVER (PARTITION BY user_id ORDER BY affinity DESC, tag))
            UNION SELECT user_id, '{global_tag}', {settings.site_membership} FROM past),
        shares AS (
            SELECT tag, video_id, sum(weight * membership)
                / (sum(sum(weight * membership)) OVER (PARTITION BY tag) + {settings.smoothing}) share
            FROM past JOIN members USING (user_id) GROUP BY tag, video_id),
        scores AS (
            SELECT user_id, video_id, max(membership * share) AS score
            FROM members JOIN shares USING (tag) ANTI JOIN past USING (user_id, video_id)
            GROUP BY ALL)
        SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC) AS rank, score
        FROM scores QUALIFY rank <= {settings.count}""",
    )
    rows = queries.recommend_videos(spark, data_dir).collect()
    expected = {(user_id, rank): score for user_id, rank, score in top_scores}
    assert {(row.user_id, row.rank): row.score for row in rows} == pytest.approx(
        expected
    )


def test_recommends_remaining_videos_when_user_liked_almost_all(spark):
    likes = [make_event("like", 5, user=1, video=v) for v in range(200)]
    likes += [
        make_event("like", 5, user=2, video=v) for v in range(200) if v not in (17, 199)
    ]
    likes += [make_event("like", 5, user=3, video=v) for v in range(180)]
    likes_at_cutoff = [
        make_event("like", 10, user=4, video=999),
        make_event("like", 10, user=2, video=17),
    ]
    events_df = make_df(spark, likes + likes_at_cutoff, EVENT_SCHEMA)
    ranked_lists = collect_ranked_lists(
        recommendations.recommend_videos(events_df, as_of=10)
    )
    assert ranked_lists.keys() == {2, 3} and ranked_lists[2] == [17, 199]
    assert len(ranked_lists[3]) == 10 and set(ranked_lists[3]) <= set(range(180, 200))


def test_subscribers_score_higher_and_scores_are_calibrated(spark, data_dir, site_dir):
    scored_df = queries.predict_subscription(spark, data_dir)
    expected_users = ask(
        data_dir, "SELECT id, subscription::INT, (id % 5 + 5) % 5 FROM current_users"
    )
    assert_rows(scored_df.drop("probability"), expected_users)
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.probability.between(0, 1).all()
    if data_dir == site_dir:
        positives, negatives = (
            scored_pdf.probability[scored_pdf.label == label].to_numpy()
            for label in (1, 0)
        )
        assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.72
        assert scored_pdf.probability.mean() == pytest.approx(
            scored_pdf.label.mean(), abs=0.02
        )


def test_labels_do_not_leak_into_scores_of_same_fold(spark):
    def score_first_fold(first_fold_label):
        def make_labeled_user(user_id):
            label = first_fold_label if user_id % 2 == 0 else str(int(user_id % 3 == 0))
            return user(user_id, subscription=label, categories=f"tag{user_id % 3}")

        users_df = make_df(
            spark, [make_labeled_user(user_id) for user_id in range(60)], USER_SCHEMA
        )
        scored_df = subscriptions.predict_subscription(
            users_df, make_df(spark, [], EVENT_SCHEMA), folds=2
        )
        return dict(
            scored_df.where("fold = 0").select("user_id", "probability").collect()
        )

    assert score_first_fold("0") == pytest.approx(score_first_fold("1"))


def test_suggested_tags_beat_popularity_baseline_on_held_out_videos(
    spark, data_dir, site_dir
):
    video_ids = {
        video_id for (video_id,) in ask(data_dir, "SELECT id FROM valid_videos")
    }
    labels = group_values_by_key(
        row for row in ask(data_dir, "FROM final_tags") if row[0] in video_ids
    )
    train_tags = sort_elements_by_frequency(
        tags for video_id, tags in labels.items() if video_id % 5
    )
    ranked_lists = collect_ranked_lists(queries.suggest_video_tags(spark, data_dir))
    assert ranked_lists.keys() == video_ids
    assert all(
        len(tags) == 3 and set(tags) <= set(train_tags)
        for tags in ranked_lists.values()
    )
    if data_dir == site_dir:
        held_out = {
            video_id: tags for video_id, tags in labels.items() if video_id % 5 == 0
        }
        hits = sum(
            bool(tags & set(ranked_lists[video_id]))
            for video_id, tags in held_out.items()
        )
        assert (
            hits
            >= 2 * sum(bool(tags & set(train_tags[:3])) for tags in held_out.values())
            > 0
        )


def test_held_out_video_tags_are_excluded_from_training(spark):
    videos_df = make_df(
        spark,
        [make_video(1, "Red kite"), make_video(2, "red kite"), make_video(3, "?")],
        VIDEO_SCHEMA,
    )
    events = [
        make_event("created", 1, "birds", video=1),
        make_event("created", 1, "toys", video=2),
    ]
    held_out_filter = "video_id = 2"
    suggestions_df = tag_suggestions.suggest_video_tags(
        videos_df, make_df(spark, events, EVENT_SCHEMA), held_out_filter
    )
    assert collect_ranked_lists(suggestions_df) == {
        1: ["birds"],
        2: ["birds"],
        3: ["birds"],
    }


def test_segments_are_compact_and_centroid_distances_are_exact(
    spark, data_dir, site_dir
):
    tag_counts = ask(
        data_dir, "SELECT user_id, tag, count(*) FROM like_tags GROUP BY ALL"
    )
    tagged_likes_sql = "SELECT user_id, count(DISTINCT (video_id, timestamp)) FROM like_tags GROUP BY ALL"
    segments_pdf = (
        queries.user_taste_segments(spark, data_dir).toPandas().sort_values("user_id")
    )
    assert list(zip(segments_pdf.user_id, segments_pdf.tagged_likes)) == sorted(
        ask(data_dir, tagged_likes_sql)
    )

    profiles = (
        pd.DataFrame(tag_counts)
        .pivot(index=0, columns=1, values=2)
        .fillna(0)
        .to_numpy()
    )
    profiles = profiles / np.linalg.norm(profiles, axis=1, keepdims=True)
    segment_ids, assignments = np.unique(segments_pdf.segment, return_inverse=True)
    centroids = [
        profiles[assignments == segment].mean(axis=0)
        for segment in range(len(segment_ids))
    ]
    distances = np.array(
        [((profiles - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert segments_pdf.distance.to_numpy() == pytest.approx(
        distances[assignments, range(len(assignments))], abs=1e-9
    )
    if data_dir == site_dir:
        assert list(segment_ids) == list(range(12))
        assert (distances.argmin(axis=0) == assignments).mean() >= 0.95
        assert (
            segments_pdf.distance.sum()
            <= 0.85 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )


def test_every_liked_tag_is_a_feature_at_high_cardinality(spark):
    def make_tag_csv(prefix, count):
        return ",".join(f"{prefix}{n}" for n in range(count))

    events = [
        make_event("created", 1, make_tag_csv(f"{video_id}-", 100), video=video_id)
        for video_id in range(210)
    ]
    events += [
        make_event("remove_tags", 1, make_tag_csv(f"!{video_id}-", 100), video=video_id)
        for video_id in range(210)
    ] * 2
    events += [
        make_event("like", 2, user=0, video=video_id) for video_id in range(3, 210)
    ]
    events += [
        make_event("like", 2, user=user_id, video=user_id % 3)
        for user_id in range(1, 601)
    ]
    segments_pdf = segments.user_taste_segments(
        make_df(spark, events, EVENT_SCHEMA)
    ).toPandas()
    assert sorted(segments_pdf.segment.value_counts()) == [1, 200, 200, 200]
    assert segments_pdf.distance.max() < 1e-9


@pytest.mark.parametrize("people", [1, 3])
def test_users_with_identical_profiles_form_one_segment(spark, people):
    events = [
        make_event("created", 1, "a"),
        *[make_event("like", 2, user=user_id) for user_id in range(people)],
    ]
    segments_df = segments.user_taste_segments(make_df(spark, events, EVENT_SCHEMA))
    assert_rows(segments_df, [(user_id, 1, 0, 0.0) for user_id in range(people)])

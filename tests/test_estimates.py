"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql.functions import col, lit, when

from reelmill.analytics import estimates, queries
from reelmill.functions.time import DAY
from tests import brute_force
from tests.support import ask


def assert_counts_close(approx, exact):
    assert approx.keys() == exact.keys()
    for key, count in exact.items():
        assert abs(approx[key] - count) <= max(0.05 * count, 2), key


def test_tag_audiences(spark, data_dir):
    exact = ask(
        data_dir, "SELECT tag, count(DISTINCT user_id) FROM like_tags GROUP BY tag"
    )
    assert_counts_close(
        dict(queries.approx_tag_audience(spark, data_dir).collect()), dict(exact)
    )


def test_rolling_active_users(spark, data_dir):
    users_by_day = brute_force.group_values_by_key(
        ask(data_dir, "SELECT day_start, user_id FROM valid_events")
    )
    rows = queries.approx_rolling_active_users(spark, data_dir).collect()
    for window_days in (1, 7, 28):
        exact = {
            end_day: len(
                set().union(
                    *[
                        users_by_day.get(end_day - lag * DAY, ())
                        for lag in range(window_days)
                    ]
                )
            )
            for end_day in users_by_day
        }
        assert_counts_close(
            {row.day_start: row[f"users_{window_days}d"] for row in rows}, exact
        )


def test_quantiles_of_age_at_like(spark, data_dir):
    weekly_ages = ask(
        data_dir,
        """SELECT week_start, list_sort(list(timestamp - created_at))
           FROM like_rows
           JOIN (SELECT id, min(created_at) AS created_at FROM valid_videos GROUP BY id)
               ON id = video_id AND timestamp >= created_at
           GROUP BY week_start""",
    )
    estimated = queries.approx_video_age_at_like(spark, data_dir).collect()
    rows_by_week = {row.week_start: row for row in estimated}
    assert {week: row.likes for week, row in rows_by_week.items()} == {
        w: len(ages) for w, ages in weekly_ages
    }
    for week, ages in weekly_ages:
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            age = rows_by_week[week][name]
            tolerance = 0.005 * len(ages) + 1
            min_rank = bisect_left(ages, age) + 1
            max_rank = bisect_right(ages, age)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * len(ages) <= max_rank + tolerance


def test_most_liked_videos(spark, data_dir):
    exact = dict(
        ask(data_dir, "SELECT video_id, count(*) FROM like_rows GROUP BY video_id")
    )
    assert_heavy_hitters(
        queries.approx_most_liked_videos(spark, data_dir).collect(), exact
    )


def test_most_liked_videos_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    video_id = (
        when(row_id % 500 < 20, row_id % 500)
        .when(row_id % 1_100 == 21, -1)
        .otherwise(row_id)
    )
    likes_df = spark.range(600_000).select(
        video_id.alias("video_id"), lit("like").alias("event")
    )
    exact = Counter(likes_df.toArrow()["video_id"].to_pylist())
    assert_heavy_hitters(estimates.most_liked_videos(likes_df).collect(), exact)


def assert_heavy_hitters(rows, exact):
    total = sum(exact.values())
    heavy_hitters = {
        video_id for video_id, likes in exact.items() if likes >= 0.002 * total
    }
    assert heavy_hitters and heavy_hitters <= {row.video_id for row in rows}
    for row in rows:
        assert row.total_likes == total
        assert exact[row.video_id] >= 0.001 * total
        assert abs(row.likes - exact[row.video_id]) <= 0.001 * total

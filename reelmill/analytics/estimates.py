"""Approximate reports built on mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame

from reelmill.domain.events import IS_LIKE
from reelmill.domain.tag_log import TagLog
from reelmill.domain.videos import creation_times
from reelmill.functions.sql import alias_expressions
from reelmill.functions.time import DAY, week_start
from reelmill.operators.joins import lookup_join

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_BITS = 14
ACTIVE_USER_PERIODS = (1, 7, 28)

AGE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 2_000

HEAVY_HITTER_SHARE = 0.002

_USER_SKETCH = f"hll_sketch_agg(user_id, {HLL_BITS})"
_SKETCH_MERGE_PARTITIONS = 256


def tag_audience(events: DataFrame) -> DataFrame:
    """Estimate, per tag, the distinct users who liked a video while it had that tag.

    One HLL sketch is built per tag set, so sketches rather than individual likes are exploded by tag.
    """
    return (
        TagLog(events)
        .per_tag_set(*alias_expressions(users=_USER_SKETCH))
        .selectExpr("explode(tags) AS tag", "users")
        .groupBy("tag")
        .agg(*alias_expressions(likers="hll_sketch_estimate(hll_union_agg(users))"))
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Estimate trailing 1-, 7- and 28-day active users for each day with events.

    Events are scanned once to build daily HLL sketches, which are then merged for each window.
    """
    estimates = {
        f"users_{days}d": f"hll_sketch_estimate(hll_union_agg(if(age < {days}, users, NULL)))"
        for days in ACTIVE_USER_PERIODS
    }
    return (
        events.groupBy(*alias_expressions(day=f"timestamp div {DAY}"))
        .agg(*alias_expressions(users=_USER_SKETCH))
        .selectExpr("*", f"explode(sequence(0, {max(ACTIVE_USER_PERIODS) - 1})) AS age")
        .groupBy(*alias_expressions(last_day="day + age"))
        .agg(*alias_expressions(has_events="max(age = 0)", **estimates))
        .filter("has_events")
        .selectExpr(f"last_day * {DAY} AS day_start", *estimates)
    )


def video_age_at_like(videos: DataFrame, events: DataFrame) -> DataFrame:
    """Compute approximate weekly quantiles of video age, in seconds, at the time of each like."""
    likes = events.filter(IS_LIKE).select("video_id", "timestamp")
    quantiles = ", ".join(map(str, AGE_QUANTILES.values()))
    quantiles_expr = f"percentile_approx(timestamp - created_at, array({quantiles}), {QUANTILE_ACCURACY})"
    quantile_columns = [
        f"ages[{index}] AS {name}" for index, name in enumerate(AGE_QUANTILES)
    ]
    return (
        lookup_join(likes, creation_times(videos), ["video_id"])
        .filter("timestamp >= created_at")
        .groupBy(*alias_expressions(week_start=week_start("timestamp")))
        .agg(*alias_expressions(likes="count(*)", ages=quantiles_expr))
        .selectExpr("week_start", "likes", *quantile_columns)
    )


def most_liked_videos(
    events: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return every video with at least `min_share` of all likes, and none below half that share.

    Each task builds a frequent-items sketch, which avoids shuffling per-video counts. The count
    error is at most 3.5 / `max_tracked` of all likes, or less than a quarter of `min_share`.
    Sketches are merged in two stages so that no single task has to merge all of them.
    """
    max_tracked = int(16 / min_share)
    top_k = int(2 / min_share)
    return (
        events.filter(IS_LIKE)
        .selectExpr(
            "video_id", f"spark_partition_id() % {_SKETCH_MERGE_PARTITIONS} AS merger"
        )
        .groupBy("merger")
        .agg(
            *alias_expressions(
                sketch=f"approx_top_k_accumulate(video_id, {max_tracked})",
                likes="count(*)",
            )
        )
        # Group by a constant so that input without likes yields no rows instead of an unreadable sketch.
        .groupBy(*alias_expressions(everything="true"))
        .agg(
            *alias_expressions(
                sketch=f"approx_top_k_combine(sketch, {max_tracked})",
                total_likes="sum(likes)",
            )
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_likes")
        .toDF("video_id", "likes", "total_likes")
        .filter(f"likes >= {0.75 * min_share}D * total_likes")
    )

"""Streaming jobs for likes and comments. Each job takes a stream of raw events."""

from pyspark.sql import DataFrame

from reelmill.analytics.marts import TOP_VIDEOS
from reelmill.domain.events import (
    IS_COMMENT,
    IS_LIKE,
    IS_REACTION,
    LIKE_KEY,
    valid_events,
)
from reelmill.functions.sql import aggregate_columns, alias_expressions
from reelmill.functions.time import DAY, HOUR, epoch_seconds, floor_to
from reelmill.operators.merging import Merge
from reelmill.operators.ranking import top_n_per_group
from reelmill.storage.tables import VersionedTable
from reelmill.streaming.repeats import BATCH_TIME, deduplicate_stream
from reelmill.streaming.runner import LiveTable, StreamJob


def distinct_likes(event_rows: DataFrame, job: StreamJob) -> LiveTable:
    """Deduplicate likes, regardless of how often or how late they are delivered."""
    likes_df = deduplicate_stream(
        valid_events(event_rows).filter(IS_LIKE).select(*LIKE_KEY)
    )
    table = VersionedTable(
        likes_df.sparkSession, job.path("distinct_likes"), likes_df.schema
    )
    return job.append_to(table, likes_df, "update")


def top_liked_videos(
    event_rows: DataFrame, job: StreamJob, count: int = TOP_VIDEOS
) -> LiveTable:
    """Publish the most liked videos of all time after each batch."""
    totals_df = valid_events(event_rows).filter(IS_LIKE).groupBy("video_id").count()
    return _start_leaderboard(totals_df, [], "count", count, job, "top_liked_videos")


def trending_videos(
    event_rows: DataFrame,
    job: StreamJob,
    length: int = DAY,
    slide: int = 6 * HOUR,
    count: int = TOP_VIDEOS,
) -> LiveTable:
    """Rank videos by likes in sliding windows of `length` seconds, starting every `slide` seconds."""
    first_start = floor_to(f"timestamp - {length} + {slide}", slide)
    last_start = floor_to("timestamp", slide)
    totals_df = (
        valid_events(event_rows)
        .filter(IS_LIKE)
        .selectExpr(
            f"explode(sequence({first_start}, {last_start}, {slide})) AS window_start",
            "video_id",
        )
        .groupBy("window_start", "video_id")
        .agg(*alias_expressions(likes="count(*)"))
    )
    return _start_leaderboard(
        totals_df, ["window_start"], "likes", count, job, "trending_videos"
    )


def hourly_engagement(
    event_rows: DataFrame, job: StreamJob, grace_period: int = HOUR
) -> LiveTable:
    """Count likes and comments per hour and video. Each batch writes only its increments.

    Events arriving more than `grace_period` seconds after their hour ends count as `late_events`.
    """
    keys = ["hour_start", "video_id"]
    is_late = f"{epoch_seconds('received_at', ceiling=True)} - {HOUR + grace_period} > hour_start"
    indicator_exprs = {
        "likes": f"bigint({IS_LIKE} AND NOT late)",
        "comments": f"bigint({IS_COMMENT} AND NOT late)",
        "late_events": "bigint(late)",
    }
    reactions_df = (
        valid_events(event_rows)
        .filter(IS_REACTION)
        .selectExpr("*", f"{floor_to('timestamp', HOUR)} AS hour_start")
        .selectExpr("*", f"{is_late} AS late")
        .select(*keys, *alias_expressions(**indicator_exprs))
    )
    sum_by_key = Merge.summing(keys, *indicator_exprs)
    path = job.path("hourly_engagement")
    table = VersionedTable(
        event_rows.sparkSession, path, reactions_df.schema, merge=sum_by_key
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(sum_by_key(batch_df), batch_id)

    return LiveTable(job.start(reactions_df, "append", write_batch), table)


def like_comment_pairs(
    event_rows: DataFrame, job: StreamJob, max_gap: int = HOUR
) -> LiveTable:
    """Emit like/comment pairs for the same user and video that are at most `max_gap` seconds apart.

    State is keyed by user, video and time bucket of width `2 * max_gap`. Each comment is replicated
    to both buckets it can match in, so an event is compared only with nearby events, even for a
    very active user on one video. A pair is emitted in the batch where its second event arrives.
    """
    keys = ["user_id", "video_id"]
    bucket_width = 2 * max_gap
    bucket = f"timestamp div {bucket_width}"
    adjacent_bucket = f"{bucket} + if(timestamp % {bucket_width} < {max_gap}, -1, 1)"
    buckets_expr = f"explode(if({IS_LIKE}, array({bucket}), array({bucket}, {adjacent_bucket}))) AS slot"

    def prior_timestamps_expr(column: str) -> str:
        return f"filter({column}, seen -> seen.batch <> {BATCH_TIME}).timestamp"

    candidate_comments = (
        "if(array_contains(old_likes, like_time), new_comments, all_comments)"
    )
    pairs_df = (
        valid_events(event_rows)
        .filter(IS_REACTION)
        .selectExpr(
            *keys,
            "event",
            buckets_expr,
            f"struct(timestamp, {BATCH_TIME} AS batch) AS seen",
        )
        .groupBy(*keys, "slot")
        .agg(
            *alias_expressions(
                likes=f"collect_set(if({IS_LIKE}, seen, NULL))",
                comments=f"collect_set(if({IS_COMMENT}, seen, NULL))",
            )
        )
        .filter("size(likes) > 0 AND size(comments) > 0")
        .selectExpr(
            *keys,
            "array_distinct(likes.timestamp) AS all_likes",
            "array_distinct(comments.timestamp) AS all_comments",
            f"{prior_timestamps_expr('likes')} AS old_likes",
            f"array_except(comments.timestamp, {prior_timestamps_expr('comments')}) AS new_comments",
        )
        .selectExpr("*", "explode(all_likes) AS like_time")
        .selectExpr(
            *keys, "like_time", f"explode({candidate_comments}) AS comment_time"
        )
        .selectExpr("*", "like_time - comment_time AS time_diff")
        .filter(f"abs(time_diff) <= {max_gap}")
    )
    table = VersionedTable(
        pairs_df.sparkSession, job.path("like_comment_pairs"), pairs_df.schema
    )
    return job.append_to(table, pairs_df, "update")


def _start_leaderboard(
    totals_df: DataFrame,
    keys: list[str],
    metric_col: str,
    count: int,
    job: StreamJob,
    table_name: str,
) -> LiveTable:
    """Start a query that ranks videos by monotonically increasing running totals.

    Only the current top N and videos whose totals just changed can be in the new top N, so each
    batch ranks only those.
    """

    def get_top_n(df: DataFrame) -> DataFrame:
        return top_n_per_group(df, keys, f"{metric_col} DESC, video_id", count)

    table = VersionedTable(
        totals_df.sparkSession, job.path(table_name), get_top_n(totals_df).schema
    )

    def update_leaderboard(changed_df: DataFrame, batch_id: int) -> None:
        candidates_df = table.read().unionByName(get_top_n(changed_df))
        table.replace(
            get_top_n(
                candidates_df.groupBy(*keys, "video_id").agg(
                    *aggregate_columns("max", metric_col)
                )
            )
        )

    return LiveTable(job.start(totals_df, "update", update_leaderboard), table)

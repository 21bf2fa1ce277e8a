"""Engagement metrics by video, creator, day and country."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reelmill.analytics.marts import TOP_VIDEOS
from reelmill.domain.events import (
    EVENT_TYPES,
    IS_COMMENT,
    IS_LIKE,
    IS_REACTION,
    reaction_counts,
)
from reelmill.domain.videos import IS_PUBLIC, creation_times
from reelmill.functions.sql import aggregate_columns, alias_expressions, quoted
from reelmill.functions.time import DAY, floor_to
from reelmill.operators.joins import lookup_join, salted_join
from reelmill.operators.ranking import top_n_per_group
from reelmill.operators.running import (
    over_preceding,
    over_following,
    with_running_aggregates,
)
from reelmill.operators.skew import (
    HotKeys,
    apply_by_key,
    find_hot_keys,
    aggregate_subgroups,
)
from reelmill.storage.scratch import Scratch


def video_engagement(videos: DataFrame, events: DataFrame) -> DataFrame:
    """Compute likes, comments, audience size and time to first like for every catalogued video."""
    created_times = creation_times(videos)
    reactions = events.filter(IS_REACTION)
    hot = find_hot_keys(reactions, ["video_id"])
    time_to_first_like = (
        f"min(if({IS_LIKE} AND timestamp >= created_at, timestamp - created_at, NULL))"
    )
    count_exprs = {
        "likes": "sum(likes)",
        "likers": "count_if(likes > 0)",
        "comments": "sum(comments)",
        "commenters": "count_if(comments > 0)",
    }

    def aggregate_per_video(df: DataFrame, hot: HotKeys) -> DataFrame:
        # Safe to broadcast: there is only one row per hot video.
        lookup = broadcast(created_times.filter(hot.is_hot)) if hot else created_times
        return (
            df.join(lookup, "video_id")
            .groupBy("video_id", "user_id")
            .agg(*reaction_counts(), *alias_expressions(wait=time_to_first_like))
            .groupBy("video_id")
            .agg(*alias_expressions(**count_exprs, seconds_to_first_like="min(wait)"))
        )

    metrics = apply_by_key(reactions, ["video_id"], aggregate_per_video, hot)
    return created_times.join(metrics, "video_id", "left").fillna(0, list(count_exprs))


def creator_stats(videos: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate engagement per creator. A video listed under two creators counts for both."""
    scratch = Scratch(events.sparkSession, "creators")
    grouped_reactions = events.filter(IS_REACTION).groupBy("video_id", "user_id")
    visits = scratch.save(grouped_reactions.agg(*reaction_counts())).rows
    per_video = visits.groupBy("video_id").agg(
        *aggregate_columns("sum", "likes", "comments"),
        *alias_expressions(visitors="count(*)"),
    )
    listings = videos.withColumnRenamed("id", "video_id")
    creator_videos = listings.groupBy("creator_id", "video_id").agg(
        *alias_expressions(public=f"max({IS_PUBLIC})")
    )
    totals = scratch.save(
        salted_join(creator_videos, per_video, ["video_id"], "left", listings)
        .fillna(0)
        .groupBy("creator_id")
        .agg(
            *alias_expressions(videos="count(*)", public_videos="count_if(public)"),
            *aggregate_columns("sum", "likes", "comments"),
            *alias_expressions(
                top_video_id="min(if(likes > 0, struct(-likes, video_id), NULL)).video_id"
            ),
            *alias_expressions(widest="max(struct(visitors, video_id))"),
        )
    ).rows
    most_visited = totals.selectExpr("creator_id", "widest.video_id AS widest_id")
    return totals.join(
        _count_visitors_outside_top_video(creator_videos, most_visited, visits),
        "creator_id",
        "left",
    ).selectExpr(
        "creator_id",
        "videos",
        "public_videos",
        "likes",
        "comments",
        "widest.visitors + coalesce(beyond_widest, 0) - 1 AS audience",
        "top_video_id",
    )


def _count_visitors_outside_top_video(
    creator_videos: DataFrame, most_visited: DataFrame, visits: DataFrame
) -> DataFrame:
    """Count the users (visitors plus the creator) who did not visit the creator's most visited video.

    Only a count is needed for that video, so its visitor rows are not duplicated for each of its creators.
    """
    other_videos = salted_join(creator_videos, most_visited, ["creator_id"]).filter(
        "video_id <> widest_id"
    )
    return (
        salted_join(visits.select("video_id", "user_id"), other_videos, ["video_id"])
        .selectExpr("creator_id", "widest_id AS video_id", "user_id")
        .union(most_visited.select("creator_id", "widest_id", "creator_id"))
        .join(visits, ["video_id", "user_id"], "left_anti")
        .groupBy("creator_id")
        .agg(*alias_expressions(beyond_widest="count(DISTINCT user_id)"))
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Count events, active users and active videos per UTC day, by event type and overall (`all`).

    A rollup with two distinct counts would expand each event to six rows before the shuffle. This
    expands it to two, one for the user and one for the video, and pivots event types into columns.
    """
    counts_by_type = {
        event_type: f"count_if(event = {quoted(event_type)})"
        for event_type in EVENT_TYPES
    }
    totals = alias_expressions(
        events="sum(if(of_user, rows, 0))",
        users="count_if(of_user)",
        videos="count_if(NOT of_user)",
    )
    return (
        events.selectExpr(
            f"{floor_to('timestamp', DAY)} AS day_start",
            "event",
            "stack(2, true, user_id, false, video_id) AS (of_user, id)",
        )
        .groupBy("day_start", "of_user", "id")
        .agg(*alias_expressions(**counts_by_type, all="count(*)"))
        .unpivot(["day_start", "of_user"], [*EVENT_TYPES, "all"], "event", "rows")
        .filter("rows > 0")
        .groupBy("day_start", "event")
        .agg(*totals)
    )


def nearest_like_per_comment(events: DataFrame) -> DataFrame:
    """Match each comment to its author's nearest like of that video; ties go to the earlier like."""
    keys = ["user_id", "video_id"]
    liked_at = "if(liked, timestamp, NULL)"
    previous_like = over_preceding("max", liked_at, inclusive=True)
    next_like = over_following("min", liked_at)
    nearest_like = (
        "if(after - timestamp < timestamp - before, after, coalesce(before, after))"
    )

    def match_comments(reactions: DataFrame, hot: HotKeys) -> DataFrame:
        event_flags = alias_expressions(
            liked=f"max({IS_LIKE})", commented=f"max({IS_COMMENT})"
        )
        per_second = aggregate_subgroups(
            reactions, [*keys, "timestamp"], hot, *event_flags
        )
        return (
            with_running_aggregates(
                per_second,
                keys,
                "timestamp",
                hot,
                before=previous_like,
                after=next_like,
            )
            .filter("commented")
            .selectExpr(
                *keys, "timestamp AS comment_time", f"{nearest_like} AS like_time"
            )
            .selectExpr("*", "like_time - comment_time AS time_diff")
        )

    return apply_by_key(events.filter(IS_REACTION), keys, match_comments)


def top_videos_per_country(
    users: DataFrame, videos: DataFrame, events: DataFrame, count: int = TOP_VIDEOS
) -> DataFrame:
    """Return the most liked public videos per country, based on each user's current country."""
    likes = events.filter(IS_LIKE).select("user_id", "video_id")
    per_country = (
        lookup_join(likes, users.selectExpr("id AS user_id", "country"), ["user_id"])
        .groupBy("country", "video_id")
        .agg(*alias_expressions(likes="count(*)"))
        .join(
            videos.filter(IS_PUBLIC).selectExpr("id AS video_id").distinct(), "video_id"
        )
    )
    return top_n_per_group(per_country, ["country"], "likes DESC, video_id", count)

"""Reports on tags and the likes attributed to them. All functions expect validated events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from reelmill.analytics.marts import TOP_VIDEOS
from reelmill.domain.events import ADD_TAGS, CREATED, IS_REMOVAL, LIKE_KEY, REMOVE_TAGS
from reelmill.domain.tag_log import TagLog
from reelmill.domain.tags import (
    IS_TAG_ACTIVE,
    current_tags,
    explode_tag_events,
    tag_summary,
)
from reelmill.functions.sql import aggregate_columns, alias_expressions, quoted
from reelmill.functions.time import WEEK
from reelmill.operators.pairs import count_shared_groups
from reelmill.operators.ranking import top_n_per_group
from reelmill.operators.running import over_following, with_running_aggregates
from reelmill.operators.skew import (
    HotKeys,
    apply_by_key,
    find_hot_keys,
    aggregate_subgroups,
)
from reelmill.storage.scratch import Scratch


def tags_at_like(events: DataFrame) -> DataFrame:
    """Return each distinct like with the tags active at that time and the prior tag event count."""
    likes = TagLog(events).likes_with_tags()
    return likes.select(*LIKE_KEY, "earlier_tag_events", *tag_summary("tags"))


def video_tag_history(events: DataFrame) -> DataFrame:
    """Return each video's full tag set at the end of every second with a tag event."""
    history = TagLog.history(events)
    return history.select("video_id", "timestamp", "tag_events", *tag_summary("tags"))


def tag_periods(events: DataFrame) -> DataFrame:
    """Return each continuous interval during which a tag was active on a video.

    Additions followed by the same removal are merged into one interval. `removed_at` is null
    if the tag is still active.
    """
    keys = ["video_id", "tag"]

    def build_periods(tag_events: DataFrame, hot_keys: HotKeys) -> DataFrame:
        edits = aggregate_subgroups(
            tag_events,
            [*keys, "timestamp"],
            hot_keys,
            *alias_expressions(removal=f"max({IS_REMOVAL})"),
        )
        next_removal = over_following("min", "if(removal, timestamp, NULL)")
        return (
            with_running_aggregates(
                edits, keys, "timestamp", hot_keys, removed_at=next_removal
            )
            .filter("NOT removal")
            .groupBy(*keys, "removed_at")
            .agg(*alias_expressions(added_at="min(timestamp)"))
            .select(*keys, "added_at", "removed_at")
        )

    return apply_by_key(explode_tag_events(events), keys, build_periods)


def tag_usage(events: DataFrame) -> DataFrame:
    """Per tag, count events by type, videos with any such event, and videos currently tagged."""
    event_types = {
        "created_events": CREATED,
        "add_events": ADD_TAGS,
        "remove_events": REMOVE_TAGS,
    }
    event_counts = {
        name: f"count_if(event = {quoted(event_type)})"
        for name, event_type in event_types.items()
    }
    video_counts = alias_expressions(
        videos_mentioned="count(*)", videos_now="count_if(carried)"
    )
    return (
        explode_tag_events(events)
        .groupBy("tag", "video_id")
        .agg(*alias_expressions(**event_counts, carried=IS_TAG_ACTIVE))
        .groupBy("tag")
        .agg(*aggregate_columns("sum", *event_counts), *video_counts)
    )


def top_videos_per_tag(events: DataFrame, n: int = TOP_VIDEOS) -> DataFrame:
    """Return the top `n` videos per tag by distinct likes received while the tag was active."""
    like_counts = (
        TagLog(events)
        .credits()
        .groupBy("tag", "video_id")
        .agg(*aggregate_columns("sum", "likes"))
    )
    return top_n_per_group(like_counts, ["tag"], "likes DESC, video_id", n)


def weekly_tag_trends(events: DataFrame) -> DataFrame:
    """Count distinct likes per tag and week, and compare with the previous calendar week."""
    previous_week_window = f"""OVER (
        PARTITION BY tag ORDER BY week_start RANGE BETWEEN {WEEK} PRECEDING AND {WEEK} PRECEDING)"""
    return (
        TagLog(events)
        .weekly_credits()
        .groupBy("tag", "week_start")
        .agg(*aggregate_columns("sum", "likes"))
        .selectExpr(
            "*", f"coalesce(sum(likes) {previous_week_window}, 0) AS previous_likes"
        )
        .selectExpr("*", "try_divide(likes, previous_likes) AS growth")
    )


def tag_cooccurrence(events: DataFrame) -> DataFrame:
    """Return co-occurring pairs of active tags; `lift` above 1 means more often than by chance."""
    materialized = Scratch(events.sparkSession, "current-tags").save(
        current_tags(events)
    )
    active_tags = materialized.rows
    hot_keys = find_hot_keys(materialized.rows, ["video_id"], materialized.count)
    videos_per_tag = active_tags.groupBy("tag").count()
    lift = "double(videos) * tagged_videos / (double(videos_a) * videos_b) AS lift"
    return (
        count_shared_groups(active_tags, "video_id", "tag", hot_keys)
        .toDF("tag_a", "tag_b", "videos")
        .join(videos_per_tag.toDF("tag_a", "videos_a"), "tag_a")
        .join(videos_per_tag.toDF("tag_b", "videos_b"), "tag_b")
        .withColumn(
            "tagged_videos", active_tags.agg(count_distinct("video_id")).scalar()
        )
        .selectExpr("tag_a", "tag_b", "videos", "videos_a", "videos_b", lift)
    )

"""Data marts built from the core tables: current users, valid videos and valid events.

The optional `hot` argument holds the precomputed hot video keys of the events, so a job that builds
several marts only has to detect skew once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from reelmill.domain.events import IS_COMMENT, IS_LIKE, IS_REACTION, reaction_counts
from reelmill.domain.tag_log import TagLog
from reelmill.domain.videos import public_listings
from reelmill.functions.sql import alias_expressions
from reelmill.operators.joins import lookup_join
from reelmill.operators.skew import HotKeys

TOP_VIDEOS = 5


def top_liked_videos(events: DataFrame, count: int = TOP_VIDEOS) -> DataFrame:
    """Return the videos with the most like rows; ties go to the smaller id."""
    like_counts = events.filter(IS_LIKE).groupBy("video_id").count()
    return like_counts.orderBy(desc("count"), "video_id").limit(count)


def average_like_comment_time_difference(events: DataFrame) -> DataFrame:
    """Average like time minus comment time over all like-comment pairs, per user and video.

    This equals the mean like time minus the mean comment time, so no self-join is needed. The
    sums use decimals because subtracting two large doubles would lose precision.
    """

    def sum_timestamps(condition: str) -> str:
        return f"sum(cast(timestamp AS decimal(19, 0))) FILTER (WHERE {condition})"

    timestamp_sums = alias_expressions(
        like_time=sum_timestamps(IS_LIKE), comment_time=sum_timestamps(IS_COMMENT)
    )
    mean_expr = "double(like_time * comments - comment_time * likes) / (double(likes) * comments)"
    return (
        events.filter(IS_REACTION)
        .groupBy("user_id", "video_id")
        .agg(*reaction_counts(), *timestamp_sums)
        .filter("likes > 0 AND comments > 0")
        .selectExpr("user_id", "video_id", f"{mean_expr} AS avg_time_diff")
    )


def public_reactions(
    listings: DataFrame, events: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Compute each active user's `likes_count` and `comments_count`, counted once per public listing."""
    reactions = events.filter(IS_REACTION).selectExpr(
        "user_id", "video_id", f"{IS_LIKE} AS liked"
    )
    counts = alias_expressions(
        likes_count="sum(if(liked, listings, 0))",
        comments_count="sum(if(liked, 0, listings))",
    )
    return (
        lookup_join(reactions, listings, ["video_id"], hot=hot)
        .groupBy("user_id")
        .agg(*counts)
    )


def user_stats(
    users: DataFrame, videos: DataFrame, events: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Count each user's likes and comments on public videos, including users with none."""
    user_names = users.selectExpr("id AS user_id", "fname", "lname")
    counts = public_reactions(public_listings(videos), events, hot)
    return user_names.join(counts, "user_id", "left").fillna(
        0, ["likes_count", "comments_count"]
    )


def likes_by_category(events: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Count likes per tag, once for each earlier tag event after which the tag was active."""
    return _sum_by_category(TagLog(events, hot).weighted_credits())


def likes_by_category_per_like(
    events: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Count likes per tag, once for each tag that the video had at the time of the like."""
    return _sum_by_category(TagLog(events, hot).credits())


def _sum_by_category(tag_likes: DataFrame) -> DataFrame:
    totals = tag_likes.groupBy(*alias_expressions(category="tag")).agg(
        *alias_expressions(count="sum(likes)")
    )
    return totals.orderBy(desc("count"), "category")

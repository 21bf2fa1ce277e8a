"""Analytics report entry points. Each runs against a site's tables."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.analytics import abuse, audience, engagement, estimates, network, tags
from reelmill.sources.delivery import Delivery, Source


def tags_at_like(spark: SparkSession, source: Source) -> DataFrame:
    """Return each like with the video's active tags as of the like's timestamp."""
    return tags.tags_at_like(Delivery(spark, source).events)


def video_tag_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return a snapshot of each video's tags for every second with a tag event."""
    return tags.video_tag_history(Delivery(spark, source).events)


def tag_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the intervals during which each tag was active on each video."""
    return tags.tag_periods(Delivery(spark, source).events)


def tag_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count additions, removals and currently tagged videos per tag."""
    return tags.tag_usage(Delivery(spark, source).events)


def top_videos_per_tag(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most liked videos for each tag."""
    return tags.top_videos_per_tag(Delivery(spark, source).events)


def weekly_tag_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Count likes per tag and week."""
    return tags.weekly_tag_trends(Delivery(spark, source).events)


def tag_cooccurrence(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of tags that co-occur on videos."""
    return tags.tag_cooccurrence(Delivery(spark, source).events)


def video_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute like, comment and audience metrics for every video in the catalogue."""
    delivery = Delivery(spark, source)
    return engagement.video_engagement(delivery.videos, delivery.events)


def creator_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute like, comment and audience metrics for every creator."""
    delivery = Delivery(spark, source)
    return engagement.creator_stats(delivery.videos, delivery.events)


def daily_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Count events, active users and active videos per day."""
    return engagement.daily_activity(Delivery(spark, source).events)


def nearest_like_per_comment(spark: SparkSession, source: Source) -> DataFrame:
    """Match each comment to the nearest like by the same user on the same video."""
    return engagement.nearest_like_per_comment(Delivery(spark, source).events)


def top_videos_per_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most liked public videos in each country."""
    delivery = Delivery(spark, source)
    return engagement.top_videos_per_country(
        delivery.users, delivery.videos, delivery.events
    )


def user_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user profile version with its validity interval (SCD Type 2)."""
    return audience.user_history(Delivery(spark, source).user_versions)


def subscription_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Count subscriptions started and cancelled per week and country."""
    return audience.subscription_changes(Delivery(spark, source).user_versions)


def user_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Group each user's events into sessions."""
    return audience.user_sessions(Delivery(spark, source).events)


def weekly_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute user retention by weekly cohort."""
    return audience.weekly_retention(Delivery(spark, source).events)


def activity_by_subscription(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate events by the user's country and subscription status as of event time."""
    delivery = Delivery(spark, source)
    return audience.activity_by_subscription(delivery.user_versions, delivery.events)


def user_interest_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count users and subscribers per country and declared interest."""
    return audience.user_interest_counts(Delivery(spark, source).users)


def interest_match(spark: SparkSession, source: Source) -> DataFrame:
    """Count each user's likes that match their declared interests."""
    delivery = Delivery(spark, source)
    return audience.interest_match(delivery.users, delivery.events)


def also_liked_videos(spark: SparkSession, source: Source) -> DataFrame:
    """For each video, return the other videos most often liked by the same users."""
    return network.also_liked_videos(Delivery(spark, source).events)


def similar_audiences(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of videos liked by nearly the same set of users."""
    return network.similar_audiences(Delivery(spark, source).events)


def creator_influence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute influence scores, giving more weight to likes from influential users."""
    delivery = Delivery(spark, source)
    return network.creator_influence(delivery.videos, delivery.events)


def linked_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of user ids linked by shared email addresses."""
    return network.linked_accounts(Delivery(spark, source).user_versions)


def core_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Return the users and videos in the densely connected core of the user-video graph."""
    return network.core_audience(Delivery(spark, source).events)


def approx_tag_audience(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct users who liked videos with each tag."""
    return estimates.tag_audience(Delivery(spark, source).events)


def approx_rolling_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate active users over rolling 1-day, 7-day and 28-day windows."""
    return estimates.rolling_active_users(Delivery(spark, source).events)


def approx_video_age_at_like(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate weekly quantiles of video age at the time of a like."""
    delivery = Delivery(spark, source)
    return estimates.video_age_at_like(delivery.videos, delivery.events)


def approx_most_liked_videos(spark: SparkSession, source: Source) -> DataFrame:
    """Find the videos with a significant share of all likes (approximate heavy hitters)."""
    return estimates.most_liked_videos(Delivery(spark, source).events)


def suspicious_like_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Flag accounts whose likes look automated or coordinated."""
    delivery = Delivery(spark, source)
    return abuse.suspicious_like_activity(
        delivery.user_rows, delivery.events, rules=delivery.rules["users"]
    )

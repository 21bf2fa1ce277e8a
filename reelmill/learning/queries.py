"""Entry points that train each model on a site's tables, with part of the data held out."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reelmill.learning import recommendations, segments, subscriptions, tag_suggestions
from reelmill.sources.delivery import Delivery, Source

# Recommendations are generated as of this time so they can be evaluated against later likes.
BACKTEST_CUTOFF = int(datetime(2024, 3, 18, tzinfo=UTC).timestamp())
# One in this many videos is held out: its tags are excluded from training.
HOLD_OUT_EVERY = 5


def recommend_videos(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend the videos each user is most likely to like after the cutoff."""
    return recommendations.recommend_videos(
        Delivery(spark, source).events, BACKTEST_CUTOFF
    )


def predict_subscription(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the probability that each user is a subscriber."""
    delivery = Delivery(spark, source)
    return subscriptions.predict_subscription(delivery.users, delivery.events)


def suggest_video_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest tags for each video based on its title."""
    delivery = Delivery(spark, source)
    holdout_condition = f"video_id % {HOLD_OUT_EVERY} = 0"
    return tag_suggestions.suggest_video_tags(
        delivery.videos, delivery.events, holdout_condition
    )


def user_taste_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Assign users to audience segments based on the tags of the videos they like."""
    return segments.user_taste_segments(Delivery(spark, source).events)

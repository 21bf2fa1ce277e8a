"""Entry points that build the data marts from a site's tables.

Each function overwrites its marts under `mart_dir`, or in a scratch directory if none is given,
and returns the written data.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmill.analytics import marts
from reelmill.plans import datamarts
from reelmill.schemas import EVENT_SCHEMA
from reelmill.session import run_concurrently
from reelmill.sources.delivery import Delivery, Source
from reelmill.storage.filesystem import join
from reelmill.storage.scratch import Scratch
from reelmill.storage.tables import overwrite


def top_liked_videos(
    spark: SparkSession, source: Source, mart_dir: str | None = None
) -> DataFrame:
    """Build the mart of the five most-liked videos."""
    mart_df = marts.top_liked_videos(Delivery(spark, source).events)
    return _publish(mart_df, mart_dir, "top_liked_videos")


def average_like_comment_time_difference(
    spark: SparkSession, source: Source, mart_dir: str | None = None
) -> DataFrame:
    """Compute the mean time from a user's comments on a video to their likes of it."""
    mart_df = marts.average_like_comment_time_difference(Delivery(spark, source).events)
    return _publish(mart_df, mart_dir, "average_like_comment_time_difference")


def user_stats(
    spark: SparkSession, source: Source, mart_dir: str | None = None
) -> DataFrame:
    """Aggregate each user's likes and comments on public videos."""
    data = Delivery(spark, source)
    return _publish(
        marts.user_stats(data.users, data.videos, data.events), mart_dir, "user_stats"
    )


def likes_by_category(
    spark: SparkSession, source: Source, mart_dir: str | None = None
) -> DataFrame:
    """Count likes per tag, weighted by the earlier tag events that left the tag on the video."""
    mart_df = marts.likes_by_category(Delivery(spark, source).events)
    return _publish(mart_df, mart_dir, "likes_by_category")


def likes_by_category_per_like(
    spark: SparkSession, source: Source, mart_dir: str | None = None
) -> DataFrame:
    """Count likes per tag, once for each tag the video had at the time of the like."""
    mart_df = marts.likes_by_category_per_like(Delivery(spark, source).events)
    return _publish(mart_df, mart_dir, "likes_by_category_per_like")


def build_datamarts(
    spark: SparkSession,
    source: Source,
    mart_dir: str | None = None,
    deduplicate: bool = False,
) -> DataFrame:
    """Write the three core tables, build all four marts from them, and return their measures."""
    data = Delivery(spark, source)
    scratch = Scratch(spark, "datamarts")
    core_dir = scratch.path("core")
    run_concurrently(
        spark,
        lambda: overwrite(data.users, join(core_dir, "users"), ["country"]),
        lambda: overwrite(data.videos, join(core_dir, "videos")),
        lambda: overwrite(
            data.events.select(*EVENT_SCHEMA.names), join(core_dir, "events")
        ),
    )
    mart_dir = mart_dir or scratch.path("datamart")
    built_marts = datamarts.build_datamarts(
        spark, core_dir, mart_dir, deduplicate=deduplicate
    )
    return datamarts.collect_mart_measures(built_marts)


def build_datamarts_deduplicated(
    spark: SparkSession, source: Source, mart_dir: str | None = None
) -> DataFrame:
    """Run `build_datamarts` with deduplication, so redelivered records count once."""
    return build_datamarts(spark, source, mart_dir, deduplicate=True)


def _publish(rows: DataFrame, mart_dir: str | None, name: str) -> DataFrame:
    return overwrite(
        rows, join(mart_dir or Scratch(rows.sparkSession, "datamart").folder, name)
    )

"""Incrementally maintain a table of distinct like counts per video and day."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.domain.events import IS_LIKE, LIKE_KEY, distinct_likes, valid_events
from reelmill.functions.sql import aggregate_columns, alias_expressions
from reelmill.functions.time import DAY, WEEK, floor_to
from reelmill.operators.merging import Merge
from reelmill.schemas import LONG, schema
from reelmill.storage.filesystem import join
from reelmill.storage.tables import VersionedTable

DAY_KEY = ["day_start", "video_id"]

_DAY_START = f"{floor_to('timestamp', DAY)} AS day_start"
# Counted likes are partitioned by week. Week numbers wrap after about twenty years, which bounds
# the partition count even if producers send bad timestamps.
_WEEK = f"timestamp div {WEEK} % 1024 AS week"
_COUNTED_LIKE_SCHEMA = schema(user_id=LONG, video_id=LONG, timestamp=LONG, week=LONG)
_DAILY_LIKES_SCHEMA = schema(day_start=LONG, video_id=LONG, likes=LONG)


def daily_likes_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of `day_start`, `video_id` and `likes`. Each batch stores only its delta."""
    sum_merge = Merge.summing(DAY_KEY, "likes")
    return VersionedTable(
        spark, join(folder, "daily_likes"), _DAILY_LIKES_SCHEMA, merge=sum_merge
    )


def refresh_daily_likes(events_df: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Add new likes to the counts for their event date, and return the table with `likes_added`.

    Batch IDs increase from 0, and an interrupted batch must be retried with the same ID. Counts
    are derived from the persisted likes, so retries are idempotent. Deduplication reads only the
    week partitions that the batch touches.
    """
    spark = events_df.sparkSession
    daily_table = daily_likes_table(spark, folder)
    counted_path = join(folder, "counted_likes")
    counted_table = VersionedTable(
        spark, counted_path, _COUNTED_LIKE_SCHEMA, partition_by=["week"]
    )
    likes_df = valid_events(events_df).filter(IS_LIKE)
    new_likes_df = distinct_likes(likes_df)
    if counted_table.has_commits():
        weeks = likes_df.selectExpr(_WEEK).distinct().collect()
        existing_df = counted_table.read()
        same_weeks_df = existing_df.filter(
            existing_df["week"].isin([row.week for row in weeks])
        )
        new_likes_df = new_likes_df.join(same_weeks_df, list(LIKE_KEY), "left_anti")
    counted_table.append(new_likes_df.selectExpr("*", _WEEK), batch_id)
    batch_likes_df = counted_table.read_batch(batch_id).selectExpr(
        _DAY_START, "video_id"
    )
    delta_df = batch_likes_df.groupBy(*DAY_KEY).agg(
        *alias_expressions(likes="count(*)")
    )
    daily_table.append(delta_df, batch_id)
    return (
        daily_table.read_unmerged()
        .selectExpr(*DAY_KEY, "likes", "0L AS likes_added")
        .union(daily_table.read_batch(batch_id).selectExpr(*DAY_KEY, "0L", "likes"))
        .groupBy(*DAY_KEY)
        .agg(*aggregate_columns("sum", "likes", "likes_added"))
    )

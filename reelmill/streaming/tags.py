"""Tag tables maintained from a stream of raw events, where edits may arrive out of order."""

from pyspark.sql import DataFrame

from reelmill.domain.events import (
    IS_LIKE,
    IS_REMOVAL,
    IS_TAG_EVENT,
    LIKE_KEY,
    TAG_SEPARATOR,
    valid_events,
)
from reelmill.domain.tag_log import TagLog
from reelmill.domain.tags import LISTED_TAGS
from reelmill.functions.sql import alias_expressions
from reelmill.functions.time import WEEK
from reelmill.operators.joins import size_aware_join
from reelmill.operators.merging import Merge
from reelmill.operators.skew import find_hot_keys
from reelmill.schemas import LONG, TEXT, schema
from reelmill.storage.scratch import Scratch
from reelmill.storage.tables import VersionedTable
from reelmill.streaming.repeats import deduplicate_stream
from reelmill.streaming.runner import LiveTable, StreamJob, append_batch
from reelmill.streaming.state import keep_latest_in_partition, update_state_by_key

VIDEO_TAGS_SCHEMA = schema(
    video_id=LONG, tag_count=LONG, tags=TEXT, last_edit=LONG, batch_id=LONG
)
CATEGORY_LIKES_SCHEMA = schema(category=TEXT, count=LONG)

# Event history is partitioned by `shelf`: one partition for tag events and one per week for likes.
# Likes dated after `_LAST_WEEK` because of clock skew are clamped to that week's partition.
_EDIT_SHELF, _LAST_WEEK = -1, 5_000
# Push down a video ID filter for batches with up to this many videos, so the scan can skip pages.
_MAX_FILTER_VIDEO_IDS = 1_000


def video_tags(event_rows: DataFrame, job: StreamJob) -> LiveTable:
    """Maintain each video's current tags; `batch_id` is the last batch that updated the video.

    State holds the latest edit per video and tag, which is enough to resolve late edits. Each
    batch looks up and writes only the videos it affects.
    """

    def apply_tag_edits(
        video_id: int, stored_edits: list | None, new_edits: list[list]
    ) -> tuple:
        latest_by_tag = {}
        for tag, *edit in (stored_edits or []) + new_edits:
            latest_by_tag[tag] = max(edit, latest_by_tag.get(tag, edit))
        tags = sorted(
            tag
            for tag, (_, removed) in latest_by_tag.items()
            if tag is not None and not removed
        )
        joined_tags = TAG_SEPARATOR.join(tags) if tags else None
        last_edit = max(latest_by_tag.values())[0]
        new_state = [[tag, *edit] for tag, edit in latest_by_tag.items()]
        return new_state, [(video_id, len(tags), joined_tags, last_edit)]

    keep_latest = Merge.latest(VIDEO_TAGS_SCHEMA.names, ["video_id"], ["batch_id"])
    path = job.path("video_tags")
    table = VersionedTable(
        event_rows.sparkSession, path, VIDEO_TAGS_SCHEMA, merge=keep_latest
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            table, batch_df.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id
        )

    # An event without tags still counts as an edit, so it is kept as a row with a null tag.
    tag_expr = f"explode_outer({LISTED_TAGS}) AS tag"
    tag_events_df = valid_events(event_rows).filter(IS_TAG_EVENT)
    edits_df = tag_events_df.selectExpr(
        "video_id", tag_expr, "timestamp", f"{IS_REMOVAL} AS removed"
    )
    latest_edits_df = keep_latest_in_partition(
        edits_df, ["video_id", "tag"], ["timestamp", "removed"]
    )
    videos_df = update_state_by_key(
        latest_edits_df, apply_tag_edits, VIDEO_TAGS_SCHEMA[:-1], job
    )
    return LiveTable(job.start(videos_df, "update", write_batch), table)


def likes_by_category(event_rows: DataFrame, job: StreamJob) -> LiveTable:
    """Maintain distinct like counts per tag, reattributing likes when a tag edit arrives late.

    A batch affects the attribution of its own likes and of stored likes dated after one of its
    edits to the same video. It writes the delta between their counts with and without the batch.
    """
    spark = event_rows.sparkSession
    events_df = deduplicate_stream(
        valid_events(event_rows)
        .filter(f"{IS_LIKE} OR {IS_TAG_EVENT}")
        .selectExpr(*LIKE_KEY, "event", f"if({IS_LIKE}, NULL, tags) AS tags")
    )
    sum_by_key = Merge.summing(["category"], "count")
    history_schema = schema(events_df.schema, batch_id=LONG, shelf=LONG)
    layout = {"partition_by": ["shelf"], "sort_by": ["video_id"]}
    history = VersionedTable(spark, job.path("events"), history_schema, **layout)
    mart = VersionedTable(
        spark, job.path("likes_by_category"), CATEGORY_LIKES_SCHEMA, merge=sum_by_key
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_expr = f"if({IS_LIKE}, least(timestamp div {WEEK}, {_LAST_WEEK}), {_EDIT_SHELF}) AS shelf"
        append_batch(
            history,
            batch_df.selectExpr("*", f"{batch_id}L AS batch_id", partition_expr),
            batch_id,
        )
        with Scratch(spark, "category-likes") as scratch:
            affected = scratch.save(_get_affected_events(history, batch_id, scratch))
            hot_keys = find_hot_keys(affected.rows, ["video_id"], affected.count)
            prior_df = affected.rows.filter(
                f"batch_id < {batch_id} AND first_edit IS NOT NULL"
            )
            additions_df = (
                TagLog(affected.rows, hot_keys, scratch)
                .credits()
                .select("tag", "likes")
            )
            retractions_df = (
                TagLog(prior_df, hot_keys, scratch)
                .credits()
                .selectExpr("tag", "-likes")
            )
            mart.append(
                sum_by_key(
                    additions_df.union(retractions_df).toDF(
                        *CATEGORY_LIKES_SCHEMA.names
                    )
                ),
                batch_id,
            )

    return LiveTable(job.start(events_df, "update", write_batch), mart)


def _get_affected_events(
    history: VersionedTable, batch_id: int, scratch: Scratch
) -> DataFrame:
    """Return the batch, all tag events for its videos, and their likes after `first_edit`.

    `first_edit` is the time of the batch's earliest edit to each video. Like partitions for weeks
    before the batch's earliest edit are pruned.
    """
    batch_df = history.read_batch(batch_id)
    first_edit_agg = alias_expressions(
        first_edit=f"min(if({IS_TAG_EVENT}, timestamp, NULL))"
    )
    batch_videos = scratch.save(
        batch_df.groupBy("video_id").agg(*first_edit_agg), earliest="min(first_edit)"
    )
    partition_filter = f"shelf = {_EDIT_SHELF}"
    if earliest_edit := batch_videos.metrics["earliest"]:
        partition_filter += f" OR shelf >= {min(earliest_edit // WEEK, _LAST_WEEK)}"
    prior_df = history.read().filter(partition_filter).filter(f"batch_id < {batch_id}")
    if batch_videos.count <= _MAX_FILTER_VIDEO_IDS:
        prior_df = prior_df.filter(
            prior_df["video_id"].isin([row[0] for row in batch_videos.rows.collect()])
        )
    joined_df = size_aware_join(
        prior_df.union(batch_df), batch_videos.rows, ["video_id"]
    )
    return joined_df.filter(
        f"batch_id = {batch_id} OR {IS_TAG_EVENT} OR timestamp > first_edit"
    )

"""Video catalogue definitions. An id can appear in several rows, possibly with different values."""

import re

from pyspark.sql import DataFrame

from reelmill.functions.sql import alias_expressions
from reelmill.functions.text import integer, matches
from reelmill.operators.validation import Rules, valid_filter_sql
from reelmill.schemas import VIDEO_SCHEMA

# A watch URL is the site's prefix followed by the video code.
WATCH_URL_PREFIX = "https://tube.example/video?v="
VIDEO_CODE_PATTERN = r"[0-9a-zA-Z]{4,}"

# The source provides the creation timestamp as a string.
CREATION_EPOCH = integer("creation_timestamp", padded=True)
IS_PUBLIC = "private = 0"


def video_rules(url_prefix: str = WATCH_URL_PREFIX) -> Rules:
    """Return the validation rules a catalogue row must pass to be loaded into the core table."""
    return {
        "id": "id IS NOT NULL",
        "name": "name <> ''",
        "url": matches("url", re.escape(url_prefix) + VIDEO_CODE_PATTERN),
        "creation_timestamp": f"{CREATION_EPOCH} > 0",
        "creator_id": "creator_id IS NOT NULL",
        "private": "try_cast(private AS int) IN (0, 1)",
    }


def valid_videos(df: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Return all catalogue rows that pass video validation."""
    return df.filter(valid_filter_sql(rules or video_rules())).selectExpr(
        *VIDEO_SCHEMA.names
    )


def public_listings(videos: DataFrame) -> DataFrame:
    """Count the public catalogue rows per `video_id` as `listings`."""
    return videos.filter(IS_PUBLIC).groupBy("id").count().toDF("video_id", "listings")


def creation_times(videos: DataFrame) -> DataFrame:
    """Return the earliest creation time per `video_id` as `created_at`."""
    return videos.groupBy(*alias_expressions(video_id="id")).agg(
        *alias_expressions(created_at=f"min({CREATION_EPOCH})")
    )

"""Derive each video's active tags from its tag events.

`created` and `add_tags` add tags to a video and `remove_tags` removes them. If both happen in the
same second, the removal takes precedence.
"""

from pyspark.sql import Column, DataFrame

from reelmill.domain.events import IS_REMOVAL, IS_TAG_EVENT, TAG_SEPARATOR
from reelmill.functions.sql import alias_expressions, quoted
from reelmill.functions.text import join_or_null

# The distinct tags in an event. Empty strings are kept as tags.
LISTED_TAGS = f"array_distinct(split(tags, {quoted(TAG_SEPARATOR)}))"

# Aggregate over the events of one video and tag: true if the tag is active after all of them.
IS_TAG_ACTIVE = (
    f"max(if({IS_REMOVAL}, 0, timestamp)) > max(if({IS_REMOVAL}, timestamp, 0))"
)


def tag_summary(tags: str) -> list[Column]:
    """Return the `tag_count` and `tags` columns for a sorted, nullable array of tags."""
    return alias_expressions(
        tag_count=f"coalesce(array_size({tags}), 0L)",
        tags=join_or_null(tags, TAG_SEPARATOR),
    )


def explode_tag_events(events: DataFrame) -> DataFrame:
    """Explode each tag event into one row per distinct `tag`."""
    tag = f"explode({LISTED_TAGS}) AS tag"
    return events.filter(IS_TAG_EVENT).selectExpr("video_id", "timestamp", "event", tag)


def current_tags(events: DataFrame) -> DataFrame:
    """Return the (`video_id`, `tag`) pairs that are active after applying all events."""
    tag_state = (
        explode_tag_events(events)
        .groupBy("video_id", "tag")
        .agg(*alias_expressions(carried=IS_TAG_ACTIVE))
    )
    return tag_state.filter("carried").drop("carried")

"""Event log definitions. Events have no id, so duplicates are identified by their content."""

from pyspark.sql import Column, DataFrame

from reelmill.functions.sql import alias_expressions, is_in
from reelmill.operators.validation import Rules, valid_filter_sql

# Event types emitted by upstream producers.
CREATED = "created"
LIKE = "like"
ADD_TAGS = "add_tags"
REMOVE_TAGS = "remove_tags"
COMMENTED = "commented"
EVENT_TYPES = (CREATED, LIKE, ADD_TAGS, REMOVE_TAGS, COMMENTED)

IS_LIKE = is_in("event", [LIKE])
IS_COMMENT = is_in("event", [COMMENTED])
IS_REACTION = is_in("event", [LIKE, COMMENTED])
IS_TAG_EVENT = is_in("event", [CREATED, ADD_TAGS, REMOVE_TAGS])
IS_REMOVAL = is_in("event", [REMOVE_TAGS])

TAG_SEPARATOR = ","

# Deduplication key for likes.
LIKE_KEY = ("user_id", "video_id", "timestamp")


def event_rules() -> Rules:
    """Return the validation rules an event must pass to be loaded into the core table."""
    return {
        "user_id": "user_id IS NOT NULL",
        "video_id": "video_id IS NOT NULL",
        "event": is_in("event", EVENT_TYPES),
        "timestamp": "timestamp > 0",
    }


def reaction_counts() -> list[Column]:
    """Return the `likes` and `comments` count aggregates."""
    return alias_expressions(
        likes=f"count_if({IS_LIKE})", comments=f"count_if({IS_COMMENT})"
    )


def valid_events(df: DataFrame) -> DataFrame:
    """Return the rows that pass event validation, including duplicates."""
    return df.filter(valid_filter_sql(event_rules()))


def distinct_likes(events: DataFrame) -> DataFrame:
    """Return likes deduplicated on `LIKE_KEY`."""
    return events.filter(IS_LIKE).select(*LIKE_KEY).distinct()


def distinct_like_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct (`user_id`, `video_id`) pairs with at least one like."""
    return events.filter(IS_LIKE).select("user_id", "video_id").distinct()

"""Point-in-time attribution of likes to tags. Only tag events from strictly earlier seconds apply.

Joining likes to all preceding tag events would be quadratic for a busy video. Instead, both are
shuffled together once, sorted by time, and processed in a single pass per video.

To handle skew, hot videos are split into slices that can be processed independently. Each slice
covers one time bucket and starts with the tag state carried over from earlier buckets. If a bucket
still has too many likes, such as a burst within one second, its likes are salted across several
slices and its tag events are replicated to each of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from reelmill.domain.events import IS_LIKE, IS_REMOVAL, IS_TAG_EVENT, LIKE_KEY
from reelmill.domain.tags import LISTED_TAGS
from reelmill.functions.sql import alias_expressions
from reelmill.functions.time import week_start
from reelmill.operators.skew import HotKeys, find_hot_keys
from reelmill.session import shuffle_partitions
from reelmill.storage.scratch import Scratch

_TAG_LIKE_COLUMNS = ("video_id", "tag", "likes")

# Sentinel timestamp for a slice's carryover entries. It sorts before every valid event.
_CARRYOVER_ENTRY = 0
# Activity is uneven over time, so a hot video gets more time buckets than it needs partitions.
_TIME_RANGES_PER_PARTITION = 16
# A tag event costs more than a like because it produces a new snapshot of all active tags.
_EVENT_COST = f"if({IS_LIKE}, 1, 20)"


class TagLog:
    """Attributes likes to tags, given a DataFrame of validated events.

    `hot` holds the skewed video keys, which are detected if not provided. `scratch` is the
    temporary storage used to materialize their rows.
    """

    def __init__(
        self,
        events: DataFrame,
        hot: HotKeys | None = None,
        scratch: Scratch | None = None,
    ):
        events = events.filter(f"{IS_LIKE} OR {IS_TAG_EVENT}")
        hot = (
            find_hot_keys(events, ["video_id"], weight=_EVENT_COST)
            if hot is None
            else hot
        )
        non_hot_entries = _entries(events.filter(f"NOT {hot.is_hot}"))
        self._entries = non_hot_entries.selectExpr(
            "*", "0L AS slice", "0L AS likes_beyond"
        )
        self._keys = ["video_id"]
        if hot:
            scratch = scratch or Scratch(events.sparkSession, "hot-videos")
            hot_entries = _slice_hot_videos(events.filter(hot.is_hot), hot, scratch)
            self._entries = self._entries.unionByName(hot_entries)
            self._keys.append("slice")
        self._in_slice = f"PARTITION BY {', '.join(self._keys)}"
        self._backwards = (
            f"{self._in_slice} ORDER BY timestamp DESC, user_id NULLS FIRST"
        )
        self._tasks = shuffle_partitions(events.sparkSession)

    def credits(self) -> DataFrame:
        """Return partial counts (`video_id`, `tag`, `likes`) that sum to distinct likes per tag."""
        return self._gains(self._with_later_likes(), "later_likes").select(
            *_TAG_LIKE_COLUMNS
        )

    def weekly_credits(self) -> DataFrame:
        """Return the counts from `credits`, broken down by the `week_start` of the likes.

        With likes numbered from newest to oldest, each tag addition and each week covers a
        contiguous range. The weekly count is the size of the overlap between the two.
        """
        week = week_start("timestamp")
        with_week_boundaries = self._with_later_likes(
            f"NOT {week} <=> lead({week}) OVER ({self._backwards})"
        )
        week_boundary = (
            f"if(marked, struct({week} AS week_start, later_likes AS likes_from), NULL)"
        )
        weeks = f"sort_array(collect_list({week_boundary}) OVER ({self._in_slice})) AS weeks"
        lower_bound = (
            "greatest(later_likes - likes, get(weeks, week_no + 1).likes_from)"
        )
        return (
            self._gains(with_week_boundaries.selectExpr("*", weeks), "later_likes")
            .selectExpr("*", "posexplode(weeks) AS (week_no, week)")
            .withColumn(
                "likes", expr(f"least(later_likes, week.likes_from) - {lower_bound}")
            )
            .filter("likes > 0")
            .select(*_TAG_LIKE_COLUMNS, "week.week_start")
        )

    def weighted_credits(self) -> DataFrame:
        """Return `credits` with a like counted once per earlier tag event that left the tag active.

        A tag event's weight is the number of likes after it, regardless of later tag changes.
        """
        weight = f"if(timestamp = {_CARRYOVER_ENTRY}, 0, tag_events * (later_likes + likes_beyond))"
        remaining_weight = (
            f"sum({weight}) OVER ({self._in_slice} ORDER BY timestamp DESC)"
        )
        weighted = self._with_later_likes().selectExpr(
            "*", f"{remaining_weight} AS later_weight"
        )
        return self._gains(weighted, "later_weight").select(*_TAG_LIKE_COLUMNS)

    def likes_with_tags(self) -> DataFrame:
        """Return distinct likes with `earlier_tag_events` and the sorted active `tags`, if any."""
        return self._swept_likes().select(*LIKE_KEY, "earlier_tag_events", "tags")

    def per_tag_set(self, *aggregates: Column) -> DataFrame:
        """Return `tags` and the aggregates for each run of distinct likes between tag events."""
        grouped_likes = self._swept_likes().groupBy(*self._keys, "earlier_tag_events")
        return grouped_likes.agg(
            *alias_expressions(tags="any_value(tags_if_first, true)"), *aggregates
        )

    @classmethod
    def history(cls, events: DataFrame) -> DataFrame:
        """Return each video's sorted active `tags` at the end of every second with `tag_events`."""
        versions = (
            cls(events.filter(IS_TAG_EVENT))
            ._versions()
            .filter(f"timestamp > {_CARRYOVER_ENTRY}")
        )
        return versions.select("video_id", "timestamp", "tag_events", "tags")

    def _with_later_likes(self, mark_condition: str = "false") -> DataFrame:
        """Return tag entries and likes matching `mark_condition`, with a `later_likes` column.

        `later_likes` counts the distinct likes from that row onward. A descending dense rank gives
        one rank to each distinct like and each second with tag events. Ranking the filtered rows
        again gives the number of such seconds, which is subtracted to leave only the likes.
        """
        reverse_rank = f"dense_rank() OVER ({self._backwards})"
        tag_event_seconds = (
            f"({reverse_rank} - count(user_id) OVER ({self._backwards}))"
        )
        return (
            self._entries.selectExpr(
                "*", f"{reverse_rank} AS place", f"{mark_condition} AS marked"
            )
            .filter("user_id IS NULL OR marked")
            .selectExpr("*", f"place - {tag_event_seconds} AS later_likes")
        )

    def _gains(self, edits: DataFrame, remaining_col: str) -> DataFrame:
        """Credit each tag addition with `remaining_col` minus its value at the tag's next event."""
        tag_window = f"{self._in_slice}, tag ORDER BY timestamp, removal"
        return (
            edits.filter("tag IS NOT NULL")
            .selectExpr(
                "*",
                f"{remaining_col} - lead({remaining_col}, 1, 0) OVER ({tag_window}) AS likes",
            )
            .filter("NOT removal AND likes > 0")
        )

    def _versions(self) -> DataFrame:
        """Return a snapshot of `tags` per slice at the end of each second with tag events.

        Versions are numbered from newest to oldest. An added tag is exploded into every version
        from its addition up to, but not including, the tag's next event.
        """
        version = f"dense_rank() OVER ({self._in_slice} ORDER BY timestamp DESC)"
        newer_version = f"lag(version, 1, 0) OVER ({self._in_slice}, tag ORDER BY version, removal DESC)"
        covered_versions = "sequence(version, if(standing IS NULL, version, newer + 1))"
        return (
            self._entries.filter("NOT liked")
            # Long histories grow when exploded, so don't let input size set the partition count.
            .repartition(self._tasks, *self._keys)
            .selectExpr("*", f"{version} AS version")
            .selectExpr("*", f"{newer_version} AS newer")
            .selectExpr("*", "if(removal OR newer = version, NULL, tag) AS standing")
            .selectExpr("*", f"explode({covered_versions}) AS covered")
            .groupBy(*self._keys, "covered")
            .agg(
                *alias_expressions(
                    timestamp="max(timestamp)",
                    tag_events="sum(if(covered = version, tag_events, 0))",
                    tags="sort_array(collect_list(standing))",
                )
            )
            .drop("covered")
        )

    def _swept_likes(self) -> DataFrame:
        """Forward-fill the latest tag snapshot onto likes; drop duplicates, which sort together."""
        ascending_window = f"{self._in_slice} ORDER BY timestamp, user_id NULLS LAST"
        running_window = f"{ascending_window} ROWS UNBOUNDED PRECEDING"
        window_columns = alias_expressions(
            tags=f"last(tags, true) OVER ({running_window})",
            tags_if_first=f"lag(tags) OVER ({ascending_window})",
            earlier_tag_events=f"coalesce(sum(tag_events) OVER ({running_window}), 0)",
            same_user=f"user_id <=> lag(user_id) OVER ({ascending_window})",
            same_second=f"timestamp <=> lag(timestamp) OVER ({ascending_window})",
        )
        return (
            self._entries.filter("liked")
            .select(*self._keys, "timestamp", "user_id")
            .unionByName(self._versions(), allowMissingColumns=True)
            .repartition(self._tasks, *self._keys)
            .select(*self._keys, "timestamp", "user_id", *window_columns)
            .filter("user_id IS NOT NULL AND NOT (same_user AND same_second)")
        )


def _entries(events: DataFrame) -> DataFrame:
    """Flatten events into one row per like and one row per `tag` of each tag event.

    Only likes have a `user_id`. An event without tags gets a null `tag`. `tag_events` is 1 on the
    first row of a tag event and 0 otherwise, so each event is counted once.
    """
    exploded_tags = (
        f"posexplode_outer(if({IS_LIKE}, NULL, {LISTED_TAGS})) AS (place, tag)"
    )
    return events.selectExpr("*", exploded_tags).selectExpr(
        "video_id",
        "timestamp",
        f"{IS_LIKE} AS liked",
        f"if({IS_LIKE}, user_id, NULL) AS user_id",
        "tag",
        f"{IS_REMOVAL} AS removal",
        f"if({IS_LIKE} OR place > 0, 0L, 1L) AS tag_events",
    )


def _slice_hot_videos(events: DataFrame, hot: HotKeys, scratch: Scratch) -> DataFrame:
    """Return hot video entries with their `slice` and `likes_beyond`, the likes in later buckets.

    Only the first slice of each time bucket gets `likes_beyond`, to avoid double counting.
    """
    # Deduplicate first, since slicing cannot spread identical rows across partitions.
    deduplicated = scratch.save(
        _entries(events)
        .groupBy("video_id", "timestamp", "liked", "user_id", "tag")
        .agg(*alias_expressions(removal="max(removal)", tag_events="sum(tag_events)")),
        usual_times="percentile_approx(if(liked, NULL, timestamp), array(0.1, 0.9), 100)",
    )
    # Buckets span p10-p90 of tag event times plus a margin. Outliers fall into the end buckets.
    p10, p90 = deduplicated.metrics["usual_times"] or (0, 0)
    margin = (p90 - p10) / 4 + 1
    num_buckets = f"{hot.parts} * {_TIME_RANGES_PER_PARTITION}"
    time_bucket = (
        f"width_bucket(timestamp, {p10 - margin}D, {p90 + margin}D, {num_buckets})"
    )
    entries = deduplicated.rows.selectExpr(
        "*", f"coalesce({time_bucket}, 0) AS stretch"
    )

    descending_window = "OVER (PARTITION BY video_id ORDER BY stretch DESC)"
    slice_layout = (
        entries.groupBy("video_id", "stretch")
        .agg(
            *alias_expressions(
                likes="count_if(liked)",
                parts=f"count_if(liked) div {hot.rows_per_part} + 1",
            )
        )
        .selectExpr(
            "*",
            f"sum(parts) {descending_window} - parts AS first_slice",
            f"sum(likes) {descending_window} - likes AS likes_beyond",
        )
    )
    salts = "if(liked, array(pmod(xxhash64(user_id, timestamp), parts)), sequence(0, parts - 1))"
    return (
        entries.unionByName(
            _build_carryover_entries(entries, f"{num_buckets} + 1"),
            allowMissingColumns=True,
        )
        # Safe to broadcast: rows per partition are fixed and `find_hot_keys` bounds the partitions.
        .join(broadcast(slice_layout), ["video_id", "stretch"])
        .selectExpr("*", f"explode({salts}) AS part")
        .selectExpr(
            *deduplicated.rows.columns,
            "first_slice + part AS slice",
            "if(part = 0 AND NOT liked, likes_beyond, 0) AS likes_beyond",
        )
    )


def _build_carryover_entries(entries: DataFrame, last_bucket: str) -> DataFrame:
    """For each time bucket, build one entry per tag summarizing its events in earlier buckets."""
    tag_window = "OVER (PARTITION BY video_id, tag ORDER BY stretch)"
    return (
        entries.filter("NOT liked")
        .groupBy("video_id", "tag", "stretch")
        .agg(
            *alias_expressions(
                removal="max_by(removal, timestamp)", counted="sum(tag_events)"
            )
        )
        .selectExpr(
            "*",
            f"sum(counted) {tag_window} AS tag_events",
            f"coalesce(lead(stretch) {tag_window}, {last_bucket}) AS holds_until",
        )
        .filter("stretch < holds_until")
        .selectExpr(
            "video_id",
            f"{_CARRYOVER_ENTRY}L AS timestamp",
            "false AS liked",
            "tag",
            "removal",
            "tag_events",
            "explode(sequence(stretch + 1, holds_until)) AS stretch",
        )
    )

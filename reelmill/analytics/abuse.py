"""Flag accounts with automated or coordinated like activity for manual review.

Coordinated groups are detected from shared activity fingerprints, shared email addresses, and
likes of the same videos at the same times.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelmill.analytics.gatherings import build_cooccurrence_links
from reelmill.analytics.network import linked_accounts
from reelmill.domain.events import IS_LIKE, distinct_likes
from reelmill.domain.users import valid_users
from reelmill.functions.sql import (
    aggregate_columns,
    alias_expressions,
    join_matching_names,
)
from reelmill.functions.time import DAY, MINUTE
from reelmill.operators.graph import connected_components
from reelmill.operators.joins import salted_join
from reelmill.operators.running import over_preceding, with_running_aggregates
from reelmill.operators.skew import (
    HotKeys,
    apply_by_key,
    find_hot_keys,
    spread,
    aggregate_subgroups,
    with_group_totals,
)
from reelmill.operators.validation import Rules
from reelmill.session import run_concurrently
from reelmill.storage.scratch import Scratch, materialize


@dataclass(frozen=True)
class Thresholds:
    """Minimum values that trigger each flag reason."""

    # burst: likes within one minute.
    likes_per_minute: int = 10
    # volume: likes within one day.
    likes_per_day: int = 100
    # repeat: distinct likes of the same video.
    likes_per_video: int = 25
    # clockwork: identical intervals between likes, which must also be most of the account's intervals.
    equal_pauses: int = 10
    # lockstep: accounts that liked the same videos within seconds of each other, regardless of
    # their other likes, or that liked exactly the same set of videos on one day.
    lockstep_accounts: int = 3
    lockstep_videos: int = 4
    lockstep_seconds: int = 10 * MINUTE
    # shared_address: videos also liked by a linked account; must be most of the account's liked videos.
    co_liked_videos: int = 5
    # no_profile: likes from a user id with no profile record, valid or rejected.
    likes_without_profile: int = 20


def suspicious_like_activity(
    user_rows: DataFrame,
    events: DataFrame,
    thresholds: Thresholds = Thresholds(),
    rules: Rules | None = None,
) -> DataFrame:
    """Return one row per flagged account, with its `reasons` and supporting metrics.

    `ring_id` is the smallest user id in the account's coordinated group, or null if it has none.
    `rules` are the validation rules for user profiles.
    """
    raw_likes = events.filter(IS_LIKE)
    hot = find_hot_keys(raw_likes, ["user_id"])
    likes = materialize(_aggregate_by_account(raw_likes, distinct_likes, hot), "likes")
    scratch = Scratch(events.sparkSession, "accounts")
    accounts, timing, diversity, coordinated_groups = run_concurrently(
        events.sparkSession,
        lambda: scratch.save(_get_registered_accounts(user_rows, rules)),
        lambda: scratch.save(
            apply_by_key(likes, ["user_id"], _compute_timing_metrics, hot)
        ),
        lambda: scratch.save(
            _aggregate_by_account(likes, _compute_diversity_metrics, hot)
        ),
        lambda: _find_coordinated_groups(likes, thresholds, hot),
    )
    conditions = _build_reason_conditions(thresholds)
    return (
        spread(
            timing.rows, ["user_id"], timing.count + diversity.count + accounts.count
        )
        .join(diversity.rows, "user_id")
        .join(coordinated_groups, "user_id", "left")
        .join(_count_co_liked_videos(likes, accounts.rows, hot), "user_id", "left")
        .join(accounts.rows, "user_id", "left")
        .selectExpr(
            "user_id",
            f"{join_matching_names(conditions)} AS reasons",
            f"least(lockstep_ring, if({conditions['shared_address']}, group_id, NULL)) AS ring_id",
            "likes",
            "videos",
            "most_per_minute",
            "most_per_day",
            "most_per_video",
            "equal_pauses",
            "coalesce(co_liked_videos, 0) AS co_liked_videos",
        )
        .filter("reasons <> ''")
    )


def _build_reason_conditions(thresholds: Thresholds) -> dict[str, str]:
    return {
        "burst": f"most_per_minute >= {thresholds.likes_per_minute}",
        "volume": f"most_per_day >= {thresholds.likes_per_day}",
        "repeat": f"most_per_video >= {thresholds.likes_per_video}",
        "clockwork": f"equal_pauses >= {thresholds.equal_pauses} AND 2 * equal_pauses >= likes",
        "lockstep": "lockstep_ring IS NOT NULL",
        "shared_address": f"co_liked_videos >= greatest({thresholds.co_liked_videos}, videos div 2 + 1)",
        "no_profile": f"registered IS NULL AND likes >= {thresholds.likes_without_profile}",
    }


def _get_registered_accounts(user_rows: DataFrame, rules: Rules | None) -> DataFrame:
    """Return every `registered` user id, with its linked-account group if it has a valid profile."""
    registered = user_rows.selectExpr("id", "true AS registered").distinct()
    groups = linked_accounts(valid_users(user_rows, rules))
    return registered.join(groups, "id", "left").withColumnRenamed("id", "user_id")


def _aggregate_by_account(
    likes: DataFrame, aggregate: Callable[[DataFrame], DataFrame], hot: HotKeys
) -> DataFrame:
    """Apply a per-account aggregation, scaling the number of tasks to the volume of likes."""
    return apply_by_key(likes, ["user_id"], lambda df, _: aggregate(df), hot)


def _compute_diversity_metrics(likes: DataFrame) -> DataFrame:
    """Compute each account's total `likes`, distinct `videos` and maximum likes of one video."""
    per_video = likes.groupBy("user_id", "video_id").count()
    return per_video.groupBy("user_id").agg(
        *alias_expressions(
            likes="sum(count)", videos="count(*)", most_per_video="max(count)"
        )
    )


def _compute_timing_metrics(likes: DataFrame, hot: HotKeys) -> DataFrame:
    """Compute each account's peak likes per minute and day, and the count of its most common interval."""
    per_second = aggregate_subgroups(
        likes, ["user_id", "timestamp"], hot, *alias_expressions(count="count(*)")
    )
    previous = over_preceding("max", "timestamp")
    stack_expr = f"""stack(3,
        'minute', timestamp div {MINUTE}, count,
        'day', timestamp div {DAY}, count,
        'pause', timestamp - previous, bigint(previous IS NOT NULL)) AS (unit, value, count)"""
    metric_units = {
        "most_per_minute": "minute",
        "most_per_day": "day",
        "equal_pauses": "pause",
    }
    max_exprs = {
        name: f"max(if(unit = '{unit}', count, 0))"
        for name, unit in metric_units.items()
    }
    return (
        with_running_aggregates(
            per_second, ["user_id"], "timestamp", hot, previous=previous
        )
        .selectExpr("user_id", stack_expr)
        .groupBy("user_id", "unit", "value")
        .agg(*aggregate_columns("sum", "count"))
        .groupBy("user_id")
        .agg(*alias_expressions(**max_exprs))
    )


def _find_coordinated_groups(
    likes: DataFrame, thresholds: Thresholds, hot: HotKeys
) -> DataFrame:
    """Return the accounts in sufficiently large coordinated groups, with each group's smallest id."""
    edges = _link_by_time_slot(likes, thresholds, hot).union(
        _link_by_daily_video_set(likes, thresholds, hot)
    )
    components = connected_components(edges)
    members = components.union(components.select("root", "root").distinct()).toDF(
        "user_id", "ring"
    )
    rings = _add_group_stats(members, ["ring"]).filter(
        f"accounts >= {thresholds.lockstep_accounts}"
    )
    return rings.selectExpr("user_id", "ring AS lockstep_ring")


def _link_by_time_slot(
    likes: DataFrame, thresholds: Thresholds, hot: HotKeys
) -> DataFrame:
    """Build edges (`a`, `b`) connecting accounts that liked enough videos at about the same time.

    Time slots overlap by half, so likes that are close in time always share a slot.
    """
    slot_expr = f"timestamp div {thresholds.lockstep_seconds}"
    slot_columns = [
        "user_id",
        "video_id",
        f"explode(array({slot_expr} - 1, {slot_expr})) AS slot",
    ]
    slotted_likes = _aggregate_by_account(
        likes, lambda df: df.selectExpr(*slot_columns).distinct(), hot
    )
    shared_slots = _add_group_stats(slotted_likes, ["video_id", "slot"]).filter(
        "accounts > 1"
    )
    memberships = shared_slots.selectExpr(
        "user_id", "struct(accounts, video_id, slot) AS gathering"
    )
    return build_cooccurrence_links(memberships, thresholds.lockstep_videos)


def _link_by_daily_video_set(
    likes: DataFrame, thresholds: Thresholds, hot: HotKeys
) -> DataFrame:
    """Link each account `a` to the smallest account id `b` with the same set of likes on a day."""

    def compute_daily_fingerprints(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("user_id", f"timestamp div {DAY} AS day", "video_id")
            .distinct()
            .groupBy("user_id", "day")
            .agg(
                *alias_expressions(
                    videos="count(*)", fingerprint="bit_xor(xxhash64(video_id))"
                )
            )
            .filter(f"videos >= {thresholds.lockstep_videos}")
        )

    matches = _add_group_stats(
        _aggregate_by_account(likes, compute_daily_fingerprints, hot),
        ["day", "videos", "fingerprint"],
    )
    return matches.selectExpr("user_id AS a", "first_account AS b")


def _count_co_liked_videos(
    likes: DataFrame, accounts: DataFrame, hot: HotKeys
) -> DataFrame:
    """Count each account's liked videos that were also liked by an account linked to it by email."""
    linked_users = accounts.filter("group_size > 1").select("user_id", "group_id")
    linked_likes = (
        salted_join(likes, linked_users, ["user_id"], hot=hot)
        .drop("timestamp")
        .distinct()
    )
    co_likes = _add_group_stats(linked_likes, ["group_id", "video_id"]).filter(
        "accounts > 1"
    )
    return co_likes.groupBy("user_id").agg(
        *alias_expressions(co_liked_videos="count(*)")
    )


def _add_group_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add the row count (`accounts`) and smallest user id (`first_account`) of each `keys` group."""
    saved = Scratch(df.sparkSession, "deeds").save(df)
    hot = find_hot_keys(saved.rows, keys, saved.count)
    agg_exprs = {"accounts": "count(*)", "first_account": "min(user_id)"}
    return with_group_totals(saved.rows, keys, hot, **agg_exprs)

"""Audience reports: profile history, subscriptions, sessions, retention and interests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reelmill.domain.events import IS_COMMENT, IS_LIKE
from reelmill.domain.tag_log import TagLog
from reelmill.domain.users import INTERESTS, IS_SUBSCRIBER, versions_by_time
from reelmill.functions.sql import aggregate_columns, alias_expressions
from reelmill.functions.time import MINUTE, WEEK, floor_to, week_start
from reelmill.operators.joins import salted_join
from reelmill.operators.running import (
    over_preceding,
    over_following,
    with_running_aggregates,
)
from reelmill.operators.skew import (
    HotKeys,
    apply_by_key,
    find_hot_keys,
    spread,
    aggregate_subgroups,
)

SESSION_GAP = 30 * MINUTE
UNKNOWN = "unknown"


def user_history(versions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of user profiles; `valid_to` is exclusive."""
    version_aggs = {
        "version_no": over_preceding("sum", "1", inclusive=True),
        "valid_to": over_following("min", "valid_from"),
    }

    def build_history(df: DataFrame, hot: HotKeys) -> DataFrame:
        changes = _with_previous_profile(df, hot).filter(
            "NOT profile <=> previous.profile"
        )
        periods = with_running_aggregates(
            changes.drop("previous"), ["id"], "valid_from", hot, **version_aggs
        )
        return periods.select("id", "version_no", "profile.*", "valid_from", "valid_to")

    return apply_by_key(versions, ["id"], build_history)


def subscription_changes(versions: DataFrame) -> DataFrame:
    """Count `started` and `cancelled` subscriptions per week and country.

    Each version is compared with the previous one, so a user's first version is never a change.
    """

    def find_changes(df: DataFrame, hot: HotKeys) -> DataFrame:
        is_changed = "profile.subscription <> previous.profile.subscription"
        return (
            _with_previous_profile(df, hot)
            .filter(is_changed)
            .select("valid_from", "profile.*")
        )

    counts = alias_expressions(
        started=f"count_if({IS_SUBSCRIBER})", cancelled=f"count_if(NOT {IS_SUBSCRIBER})"
    )
    week = alias_expressions(week_start=week_start("valid_from"))
    return (
        apply_by_key(versions, ["id"], find_changes)
        .groupBy(*week, "country")
        .agg(*counts)
    )


def user_sessions(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events, ending a session after more than `gap` seconds of inactivity.

    Events in the same `gap`-second slot always share a session. For hot users, the window that
    detects session boundaries therefore reads one row per active slot, regardless of event count.
    """
    count_columns = ("events", "likes", "comments")
    window_clause = "OVER (PARTITION BY user_id ORDER BY began)"

    def with_session_start(spans: DataFrame) -> DataFrame:
        boundary_expr = (
            f"if(began - lag(ended) {window_clause} <= {gap}, NULL, began) AS opening"
        )
        start_expr = f"max(opening) {window_clause} AS session_start"
        return spans.selectExpr("*", boundary_expr).selectExpr("*", start_expr)

    def sessionize_by_slot(actions: DataFrame, hot: HotKeys) -> DataFrame:
        slot_key = ["user_id", "slot"]
        slotted = actions.selectExpr("*", f"{floor_to('began', gap)} AS slot")
        slots = slotted.groupBy(*slot_key).agg(
            *aggregate_columns("min", "began"), *aggregate_columns("max", "ended")
        )
        per_video = aggregate_subgroups(
            slotted,
            [*slot_key, "video_id"],
            hot,
            *aggregate_columns("sum", *count_columns),
        )
        sessionized = salted_join(
            per_video, with_session_start(slots), slot_key, hot=slotted
        )
        # The distinct video count per session reuses this shuffle.
        return spread(
            sessionized, ["user_id", "session_start", "video_id"], hot.row_count
        )

    def build_sessions(df: DataFrame, hot: HotKeys) -> DataFrame:
        actions = df.select(
            "user_id",
            "video_id",
            *alias_expressions(began="timestamp", ended="timestamp"),
            *alias_expressions(
                events="1L",
                likes=f"bigint({IS_LIKE})",
                comments=f"bigint({IS_COMMENT})",
            ),
        )
        sessionized = (
            sessionize_by_slot(actions, hot) if hot else with_session_start(actions)
        )
        return sessionized.groupBy("user_id", "session_start").agg(
            *alias_expressions(session_end="max(ended)"),
            *aggregate_columns("sum", *count_columns),
            *alias_expressions(videos="count(DISTINCT video_id)"),
        )

    return apply_by_key(events, ["user_id"], build_sessions)


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first active week."""
    # Use a decimal because the difference between two corrupt timestamps can overflow a bigint.
    offset_expr = f"(cast(week AS decimal(20, 0)) - cohort_start) div {WEEK}"
    return (
        events.selectExpr("user_id", f"{week_start('timestamp')} AS week")
        .distinct()
        .selectExpr("week", "min(week) OVER (PARTITION BY user_id) AS cohort_start")
        .groupBy("cohort_start", "week")
        .agg(*alias_expressions(active_users="count(*)"))
        .selectExpr("cohort_start", f"{offset_expr} AS week_offset", "active_users")
        .selectExpr(
            "*", "max(active_users) OVER (PARTITION BY cohort_start) AS cohort_size"
        )
        .selectExpr("*", "active_users / cohort_size AS retention")
    )


def activity_by_subscription(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Count events and users by the user's country and subscription as of the event time.

    Profile changes are unioned with the events and forward-filled, which avoids joining each
    event to every profile version.
    """
    group_columns = ["country", "subscription", "event"]
    changes = versions_by_time(versions).selectExpr(
        "id AS user_id",
        "valid_from AS timestamp",
        "struct(valid_from, profile.country, profile.subscription) AS change",
    )
    latest_change = over_preceding("max", "change", inclusive=True)

    def count_per_user(df: DataFrame, hot: HotKeys) -> DataFrame:
        if hot:
            counted = aggregate_subgroups(
                df, df.columns, hot, *alias_expressions(count="count(*)")
            )
        else:
            counted = df.selectExpr("*", "1 AS count")
        return (
            with_running_aggregates(
                counted, ["user_id"], "timestamp", hot, standing=latest_change
            )
            .filter("event IS NOT NULL")
            .select(
                "user_id", "standing.country", "standing.subscription", "event", "count"
            )
            .groupBy("user_id", *group_columns)
            .agg(*aggregate_columns("sum", "count"))
        )

    actions = events.select("user_id", "timestamp", "event")
    timeline = actions.unionByName(changes, allowMissingColumns=True)
    hot = find_hot_keys(
        events.select("user_id").union(versions.select("id")), ["user_id"]
    )
    return (
        apply_by_key(timeline, ["user_id"], count_per_user, hot)
        .groupBy(*group_columns)
        .agg(*alias_expressions(events="sum(count)", users="count(*)"))
        .fillna(UNKNOWN)
    )


def user_interest_counts(users: DataFrame) -> DataFrame:
    """Count users and subscribers by country and declared interest, with the share of the country's users."""
    # Append an empty-string interest to every user; its count is the country total.
    category_expr = (
        f"explode(array_append(coalesce({INTERESTS}, array()), '')) AS category"
    )
    counts = (
        users.selectExpr("country", "subscription", category_expr)
        .groupBy("country", "category")
        .agg(
            *alias_expressions(
                users="count(*)", subscribers=f"count_if({IS_SUBSCRIBER})"
            )
        )
    )
    country_totals = counts.groupBy("country").agg(
        *alias_expressions(residents="max(users)")
    )
    # Safe to broadcast: validation restricts users to a short list of countries.
    interest_counts = counts.filter("category <> ''").join(
        broadcast(country_totals), "country"
    )
    return interest_counts.selectExpr(*counts.columns, "users / residents AS share")


def interest_match(users: DataFrame, events: DataFrame) -> DataFrame:
    """Count each user's distinct likes of videos tagged with a declared interest at like time."""
    user_interests = users.selectExpr("id AS user_id", f"{INTERESTS} AS interests")
    likes = TagLog(events).likes_with_tags().drop("earlier_tag_events")
    counts = (
        salted_join(likes, user_interests, ["user_id"], hot=events.filter(IS_LIKE))
        .groupBy("user_id")
        .agg(
            *alias_expressions(
                likes="count(*)",
                matched_likes="count_if(arrays_overlap(tags, interests))",
            )
        )
    )
    all_users = (
        user_interests.select("user_id").join(counts, "user_id", "left").fillna(0)
    )
    return all_users.selectExpr("*", "try_divide(matched_likes, likes) AS match_rate")


def _with_previous_profile(versions: DataFrame, hot: HotKeys) -> DataFrame:
    """Return each user's `profile` per `valid_from` second, with the prior version as `previous`."""
    previous = over_preceding("max", "struct(valid_from, profile)")
    return with_running_aggregates(
        versions_by_time(versions), ["id"], "valid_from", hot, previous=previous
    )

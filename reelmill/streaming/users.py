"""Streaming jobs that maintain user activity and subscriber tables."""

from pyspark.sql import DataFrame

from reelmill.analytics.marts import public_reactions
from reelmill.domain.events import IS_REACTION, valid_events
from reelmill.domain.users import UPDATED_EPOCH, valid_users
from reelmill.domain.videos import public_listings
from reelmill.operators.merging import Merge
from reelmill.schemas import LONG, TEXT, schema
from reelmill.storage.tables import VersionedTable
from reelmill.streaming.runner import LiveTable, StreamJob, append_batch
from reelmill.streaming.state import keep_latest_in_partition, update_state_by_key

USER_STATS_SCHEMA = schema(
    user_id=LONG, fname=TEXT, lname=TEXT, likes_count=LONG, comments_count=LONG
)
SUBSCRIBER_COUNTS_SCHEMA = schema(country=TEXT, subscription=TEXT, users=LONG)

# Sort order for picking a user's latest version, omitting tie-breakers that cannot affect the group.
_VERSION_COLUMNS = ["time", "fname", "lname", "email", "country", "subscription"]
_GROUP_KEY_SLICE = slice(-2, None)


def user_stats(
    users: DataFrame, videos: DataFrame, event_rows: DataFrame, job: StreamJob
) -> LiveTable:
    """Maintain each user's like and comment counts on public videos.

    The current `users` and valid `videos` are snapshotted on the first run, so a restart stays
    consistent with earlier batches. The mart is seeded with every user's name and zero counts.
    Each batch writes only its increments, and the merge drops those with no matching user name.
    """
    spark = event_rows.sparkSession
    name_aggs = {name: f"max({name})" for name in ("fname", "lname")}
    count_aggs = {name: f"sum({name})" for name in ("likes_count", "comments_count")}
    sum_by_key = Merge(["user_id"], name_aggs | count_aggs, keep="fname IS NOT NULL")
    listings_df = public_listings(videos)
    listings_table = VersionedTable(
        spark, job.path("public_listings"), listings_df.schema
    )
    if not listings_table.has_commits():
        listings_table.replace(listings_df)
    mart = VersionedTable(
        spark, job.path("user_stats"), USER_STATS_SCHEMA, merge=sum_by_key
    )
    if not mart.has_commits():
        mart.replace(
            users.selectExpr("id", "fname", "lname", "0L", "0L").toDF(
                *USER_STATS_SCHEMA.names
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        mart.append(
            public_reactions(listings_table.read(), batch_df).to(USER_STATS_SCHEMA),
            batch_id,
        )

    reactions_df = (
        valid_events(event_rows)
        .filter(IS_REACTION)
        .select("user_id", "video_id", "event")
    )
    return LiveTable(job.start(reactions_df, "append", write_batch), mart)


def subscriber_counts(user_rows: DataFrame, job: StreamJob) -> LiveTable:
    """Maintain user counts per country and subscription from a stream of profile versions.

    State holds each user's latest version. A newer version emits -1 for the user's previous group
    and +1 for the new one, and each batch writes only the sums of these deltas.
    """

    def apply_user_versions(
        user_id: int, stored_version: list | None, new_versions: list[list]
    ) -> tuple:
        latest = max([*new_versions, stored_version or []])
        deltas = (
            [(latest, 1), (stored_version, -1)] if stored_version else [(latest, 1)]
        )
        return latest, [
            (*version[_GROUP_KEY_SLICE], delta) for version, delta in deltas
        ]

    sum_by_key = Merge.summing(_VERSION_COLUMNS[_GROUP_KEY_SLICE], "users")
    path = job.path("subscriber_counts")
    table = VersionedTable(
        user_rows.sparkSession, path, SUBSCRIBER_COUNTS_SCHEMA, merge=sum_by_key
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(table, sum_by_key(batch_df), batch_id)

    versions_df = valid_users(user_rows).selectExpr(
        "id", f"{UPDATED_EPOCH} AS time", *_VERSION_COLUMNS[1:]
    )
    latest_df = keep_latest_in_partition(versions_df, ["id"], _VERSION_COLUMNS)
    deltas_df = update_state_by_key(
        latest_df, apply_user_versions, SUBSCRIBER_COUNTS_SCHEMA, job
    )
    return LiveTable(job.start(deltas_df, "update", write_batch), table)

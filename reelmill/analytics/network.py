"""Graph analytics over users, videos and email addresses."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from reelmill.analytics.marts import TOP_VIDEOS
from reelmill.domain.events import IS_LIKE, distinct_like_pairs
from reelmill.functions.sql import aggregate_columns
from reelmill.operators.graph import connected_components, k_core, page_rank
from reelmill.operators.joins import salted_join
from reelmill.operators.overlaps import find_similar_sets, find_top_overlaps
from reelmill.operators.skew import find_hot_keys, with_group_totals
from reelmill.storage.scratch import Scratch


def also_liked_videos(
    events: DataFrame, count: int = TOP_VIDEOS, min_shared_likers: int = 3
) -> DataFrame:
    """For each video, return the other videos with the most shared likers. All users are included."""
    related = find_top_overlaps(_build_audience_sets(events), count, min_shared_likers)
    return related.toDF("video_id", "rank", "other_video_id", "shared_likers")


def similar_audiences(
    events: DataFrame, min_similarity: float = 0.5, min_likers: int = 5
) -> DataFrame:
    """Find pairs of videos liked by nearly the same users, such as episodes of a series."""
    pairs = find_similar_sets(_build_audience_sets(events), min_similarity, min_likers)
    return pairs.toDF("video_a", "video_b", "shared_likers", "similarity")


def creator_influence(
    videos: DataFrame, events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the edges from each user to the creators of the videos they liked."""
    creators = videos.selectExpr("id AS video_id", "creator_id").distinct()
    edges = (
        salted_join(
            distinct_like_pairs(events),
            creators,
            ["video_id"],
            hot=events.filter(IS_LIKE),
        )
        .filter("user_id <> creator_id")
        .selectExpr("user_id AS source", "creator_id AS target")
        .distinct()
    )
    return page_rank(edges, iterations, damping).toDF("user_id", "fans", "score")


def linked_accounts(versions: DataFrame) -> DataFrame:
    """Group user ids that are transitively connected by shared email addresses in any valid version.

    Each id is linked only to the smallest id with the same address, which avoids generating all
    pairs. Addresses are lowercased with `translate` because `lower` depends on the system locale.
    """
    address_expr = (
        f"translate(email, '{ascii_uppercase}', '{ascii_lowercase}') AS address"
    )
    scratch = Scratch(versions.sparkSession, "addresses")
    user_addresses = scratch.save(versions.selectExpr("id", address_expr).distinct())
    hot_addresses = find_hot_keys(
        user_addresses.rows, ["address"], user_addresses.count
    )
    edges = with_group_totals(
        user_addresses.rows, ["address"], hot_addresses, first_id="min(id)"
    )
    components = connected_components(edges.selectExpr("id AS a", "first_id AS b"))
    singleton_groups = user_addresses.rows.selectExpr("id", "id AS group_id")
    members = (
        singleton_groups.union(components)
        .groupBy("id")
        .agg(*aggregate_columns("min", "group_id"))
    )
    hot_groups = find_hot_keys(components, ["root"], user_addresses.count).renamed(
        "group_id"
    )
    return with_group_totals(members, ["group_id"], hot_groups, group_size="count(*)")


def core_audience(events: DataFrame, min_connections: int = 5) -> DataFrame:
    """Return the k-core of the bipartite user-video like graph, with k = `min_connections`."""
    edges = distinct_like_pairs(events).selectExpr(
        "struct(true AS is_user, user_id AS id) AS a",
        "struct(false AS is_user, video_id AS id) AS b",
    )
    kind_expr = "if(node.is_user, 'user', 'video') AS kind"
    return k_core(edges, min_connections).selectExpr(
        kind_expr, "node.id", "degree AS connections"
    )


def _build_audience_sets(events: DataFrame) -> DataFrame:
    return distinct_like_pairs(events).selectExpr(
        "video_id AS set_id", "user_id AS element"
    )

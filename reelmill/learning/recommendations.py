"""Recommend videos based on the recent likes of similar users.

A video's topic is its most widely used tag. Each user belongs to the communities of their top few
topics by TF-IDF and, with a small weight, to a global community. Each community ranks videos by
their share of its members' time-decayed likes. A video's score for a user is its maximum
membership-weighted share across that user's communities.

For a user with n likes, the top k unseen videos are therefore within the top n + k of their
communities' rankings. This gives exact results without scoring every user-video pair, and the
cost is linear in the number of likes.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelmill.domain.events import IS_LIKE, TAG_SEPARATOR
from reelmill.domain.tags import current_tags
from reelmill.functions.sql import aggregate_columns, alias_expressions, quoted
from reelmill.functions.time import WEEK
from reelmill.operators.joins import lookup_join, salted_join
from reelmill.operators.ranking import top_n_per_group
from reelmill.operators.running import over_preceding, with_running_aggregates
from reelmill.operators.skew import (
    HotKeys,
    apply_by_key,
    find_hot_keys,
    with_group_totals,
)
from reelmill.session import shuffle_partitions
from reelmill.storage.scratch import MaterializedTable, Scratch

# Tags cannot contain the separator, so it is a safe sentinel key for the global community.
_GLOBAL_COMMUNITY = quoted(TAG_SEPARATOR)
# Lower bound on a like's weight after time decay.
_MIN_WEIGHT = 1e-6
# Hot communities are ranked in log-scale score blocks, this many per factor of e.
_BLOCKS_PER_LOG = 256
# Rankings are joined to users in pages of this many videos.
_PAGE_SIZE = 32


@dataclass(frozen=True)
class Settings:
    """Recommendation count and model hyperparameters."""

    count: int = 10
    half_life: int = 3 * WEEK
    communities_per_user: int = 3
    # Added to a community's total likes to damp the scores of very small communities.
    smoothing: float = 20.0
    # Every user's weight in the global community. A user's topic memberships sum to 1.
    site_membership: float = 0.2


def recommend_videos(
    events: DataFrame, as_of: int, settings: Settings = Settings()
) -> DataFrame:
    """Return the top videos not yet liked by each user who has a like before `as_of`.

    Events at or after `as_of` are ignored. A user gets fewer than `settings.count` results only
    if no other liked videos remain to recommend.
    """
    scratch = Scratch(events.sparkSession, "recommendations")
    past_events = events.filter(f"timestamp < {as_of}")
    decay_expr = (
        f"pow(0.5, ({as_of} - min(timestamp)) / {settings.half_life}) + {_MIN_WEIGHT}D"
    )
    grouped_likes = past_events.filter(IS_LIKE).groupBy("user_id", "video_id")
    likes = scratch.save(grouped_likes.agg(*alias_expressions(weight=decay_expr)))
    users = scratch.save(
        likes.rows.groupBy("user_id").agg(*alias_expressions(liked="count(*)"))
    )
    hot_users = find_hot_keys(likes.rows, ["user_id"], likes.count)

    tagged_likes = lookup_join(
        likes.rows,
        _assign_video_topics(scratch.save(current_tags(past_events))),
        ["video_id"],
    )
    user_tag_counts = scratch.save(tagged_likes.groupBy("user_id", "tag").count())
    memberships = scratch.save(
        _compute_memberships(user_tag_counts, users, settings)
    ).rows
    community_likes = salted_join(
        likes.rows, memberships, ["user_id"], hot=hot_users
    ).groupBy("tag", "video_id")
    votes = scratch.save(
        community_likes.agg(*alias_expressions(votes="sum(weight * membership)"))
    )
    pages = scratch.save(_build_ranking_pages(votes, settings)).rows

    def select_top_unseen(df: DataFrame, hot: HotKeys) -> DataFrame:
        scored = df.groupBy("user_id", "video_id").agg(
            *aggregate_columns("max", "score", "seen")
        )
        unseen = scored.filter("NOT seen").drop("seen")
        return top_n_per_group(
            unseen, ["user_id"], "score DESC, video_id", settings.count
        )

    candidates = _score_candidates(memberships, pages, settings.count).selectExpr(
        "*", "false AS seen"
    )
    seen = likes.rows.selectExpr("user_id", "video_id", "0D", "true")
    return apply_by_key(
        candidates.union(seen), ["user_id"], select_top_unseen, hot_users
    )


def _assign_video_topics(video_tags: MaterializedTable) -> DataFrame:
    """Select each tagged video's most widely used `tag` as its topic."""
    hot_tags = find_hot_keys(video_tags.rows, ["tag"], video_tags.count)
    with_counts = with_group_totals(
        video_tags.rows, ["tag"], hot_tags, videos="count(*)"
    )
    return top_n_per_group(with_counts, ["video_id"], "videos DESC, tag", 1).select(
        "video_id", "tag"
    )


def _compute_memberships(
    user_tag_counts: MaterializedTable, users: MaterializedTable, settings: Settings
) -> DataFrame:
    """Compute each user's `membership` in the global community and their top topics by TF-IDF."""
    hot_tags = find_hot_keys(user_tag_counts.rows, ["tag"], user_tag_counts.count)
    affinities = with_group_totals(
        user_tag_counts.rows, ["tag"], hot_tags, fans="count(*)"
    ).selectExpr("user_id", "tag", f"count * ln({users.count + 1} / fans) AS affinity")
    membership_expr = (
        "affinity / sum(affinity) OVER (PARTITION BY user_id) AS membership"
    )
    return (
        top_n_per_group(
            affinities, ["user_id"], "affinity DESC, tag", settings.communities_per_user
        )
        .selectExpr("user_id", "tag", membership_expr)
        .join(users.rows, "user_id")
        .union(
            users.rows.selectExpr(
                "user_id", _GLOBAL_COMMUNITY, f"{settings.site_membership}D", "liked"
            )
        )
    )


def _build_ranking_pages(votes: MaterializedTable, settings: Settings) -> DataFrame:
    """Paginate each community's ranked `videos`, with zero-based rank (`place`) and vote `share`."""

    def add_rank(df: DataFrame, hot: HotKeys) -> DataFrame:
        with_sort_key = df.selectExpr("*", "struct(-votes, video_id) AS standing")
        block_expr = f"floor(-ln(votes) * {_BLOCKS_PER_LOG})"
        return with_running_aggregates(
            with_sort_key,
            ["tag"],
            "standing",
            hot,
            block_expr,
            place=over_preceding("sum", "1"),
        )

    hot_tags = find_hot_keys(votes.rows, ["tag"], votes.count)
    ranked = apply_by_key(votes.rows, ["tag"], add_rank, hot_tags)
    share_expr = f"votes / (all_votes + {settings.smoothing}D) AS share"
    return (
        with_group_totals(ranked, ["tag"], hot_tags, all_votes="sum(votes)")
        .groupBy("tag", *alias_expressions(page=f"place div {_PAGE_SIZE}"))
        .agg(
            *alias_expressions(
                videos=f"collect_list(struct(video_id, place, {share_expr}))"
            )
        )
    )


def _score_candidates(
    memberships: DataFrame, pages: DataFrame, top_k: int
) -> DataFrame:
    """Score the top `liked + top_k` videos in each of a user's communities."""
    page_expr = f"explode(sequence(0, (liked + {top_k - 1}) div {_PAGE_SIZE})) AS page"
    repartitioned = memberships.repartition(
        shuffle_partitions(memberships.sparkSession), "user_id", "tag"
    )
    return (
        lookup_join(repartitioned.selectExpr("*", page_expr), pages, ["tag", "page"])
        .selectExpr("user_id", "membership", "liked", "inline(videos)")
        .filter(f"place < liked + {top_k}")
        .selectExpr("user_id", "video_id", "membership * share AS score")
    )

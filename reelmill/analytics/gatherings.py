"""Link accounts that co-occur on enough distinct videos, with exact results at any group size.

A `gathering` struct identifies a group of accounts that liked a video in the same time slot. It
holds the number of `accounts`, the `video_id` and the `slot`. Pairs are first enumerated within
small groups only, then checked for additional co-occurrences in large groups. Accounts that
co-occur only in large groups are handled separately.
"""

from pyspark.sql import DataFrame

from reelmill.functions.sql import aggregate_columns, alias_expressions
from reelmill.operators.graph import connected_components
from reelmill.operators.joins import salted_join
from reelmill.operators.pairs import build_chunk_pairs, member_pairs
from reelmill.operators.ranking import top_n_per_group
from reelmill.operators.skew import (
    HotKeys,
    apply_by_key,
    find_hot_keys,
    spread,
    with_group_totals,
)
from reelmill.storage.scratch import Scratch, materialize

# Groups with more accounts than this are large. Affects how edges are found, never connectivity.
LARGE_GROUP_THRESHOLD = 64

# Number of 64-bit words in the bitmask that an account's large groups are hashed into.
_MASK_WORDS = 16


def build_cooccurrence_links(
    memberships: DataFrame,
    min_videos: int,
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Build edges (`a`, `b`) connecting accounts that co-occur on at least `min_videos` videos.

    The edges yield the same connected components as the full set of qualifying pairs.
    `memberships` must be unique on (`user_id`, `gathering`).
    """
    scratch = Scratch(memberships.sparkSession, "gatherings")
    is_large = f"gathering.accounts > {large_group_threshold}"
    partner_count_expr = f"coalesce(sum(if({is_large}, 0, gathering.accounts - 1)), 0)"
    saved = scratch.save(
        memberships, in_crowds=f"count_if({is_large})", partners=partner_count_expr
    )
    large_row_count = saved.metrics["in_crowds"]
    small_groups = saved.rows.filter(f"NOT {is_large}")
    large_groups = saved.rows.filter(is_large)
    no_hot_keys = HotKeys(("gathering",), {}, row_count=saved.count - large_row_count)
    cooccurrences = member_pairs(
        build_chunk_pairs(small_groups, "gathering", "user_id", no_hot_keys)
    ).selectExpr(
        "least(one, other) AS a", "greatest(one, other) AS b", "gathering.video_id"
    )
    pairs = (
        spread(cooccurrences, ["a", "b"], saved.metrics["partners"] // 2)
        .groupBy("a", "b")
        .agg(*alias_expressions(videos="collect_set(video_id)"))
    )
    has_min_videos = f"size(videos) >= {min_videos}"
    if not large_row_count:
        return pairs.filter(has_min_videos).select("a", "b")

    pairs = scratch.save(pairs).rows
    hot_users = find_hot_keys(large_groups, ["user_id"], large_row_count)
    bitmasks = apply_by_key(
        large_groups, ["user_id"], lambda df, _: _build_account_bitmasks(df), hot_users
    )
    visitors = scratch.save(bitmasks).rows
    return (
        pairs.filter(has_min_videos)
        .select("a", "b")
        .union(
            _verify_candidate_pairs(
                pairs.filter(f"NOT {has_min_videos}"),
                large_groups,
                visitors,
                min_videos,
            )
        )
        .union(_link_by_large_groups(large_groups, visitors, min_videos, hot_users))
    )


def _build_account_bitmasks(large_groups: DataFrame) -> DataFrame:
    """Compute each account's distinct video count (`crowded_videos`) and `mask` over its large groups.

    `hidden` counts hash collisions: groups that mapped to a bit that was already set.
    """
    word_exprs = [
        f"bit_or(if(bit div 64 = {n}, shiftleft(1L, bit % 64), 0))"
        for n in range(_MASK_WORDS)
    ]
    count_exprs = {
        "crowded_videos": "count(DISTINCT gathering.video_id)",
        "crowds": "count(*)",
    }
    collisions_expr = f"crowds - {_count_shared_bits('mask', 'mask')} AS hidden"
    return (
        large_groups.selectExpr(
            "*", f"int(pmod(xxhash64(gathering), {64 * _MASK_WORDS})) AS bit"
        )
        .groupBy("user_id")
        .agg(*alias_expressions(mask=f"array({', '.join(word_exprs)})", **count_exprs))
        .selectExpr("user_id", "crowded_videos", "mask", collisions_expr)
    )


def _verify_candidate_pairs(
    pairs: DataFrame, large_groups: DataFrame, visitors: DataFrame, min_videos: int
) -> DataFrame:
    """Keep pairs (`a`, `b`) whose `videos` plus those from shared large groups reach `min_videos`."""
    for side in ("a", "b"):
        video_counts = visitors.selectExpr(
            f"user_id AS {side}", f"crowded_videos AS reach_{side}"
        )
        pairs = salted_join(pairs, video_counts, [side])
    # Put the less active account in `a`, so its large groups are looked up among those of `b`.
    candidates = pairs.filter(
        f"size(videos) + least(reach_a, reach_b) >= {min_videos}"
    ).selectExpr(
        "if(reach_a <= reach_b, a, b) AS a",
        "if(reach_a <= reach_b, b, a) AS b",
        "videos",
    )
    groups_a, groups_b = (
        large_groups.selectExpr(f"user_id AS {side}", "gathering")
        for side in ("a", "b")
    )
    return (
        salted_join(groups_a, materialize(candidates, "hopeful-pairs"), ["a"])
        .filter("NOT array_contains(videos, gathering.video_id)")
        .join(groups_b, ["b", "gathering"], "left_semi")
        .groupBy("a", "b")
        .agg(
            *alias_expressions(
                videos="max(size(videos)) + count(DISTINCT gathering.video_id)"
            )
        )
        .filter(f"videos >= {min_videos}")
        .drop("videos")
    )


def _link_by_large_groups(
    large_groups: DataFrame, visitors: DataFrame, min_videos: int, hot_users: HotKeys
) -> DataFrame:
    """Build edges (`a`, `b`) connecting all accounts that share large groups on enough videos.

    The first pass compares each account with one account that has the same bitmask and one sampled
    from each of its groups, which connects most of a large ring. The second pass checks all pairs
    in a group that are still in different components, pruning those whose bitmasks prove that they
    share too few groups.
    """
    scratch = Scratch(large_groups.sparkSession, "crowds")
    prefixes = scratch.save(_apply_prefix_filter(large_groups, min_videos, hot_users))
    if not prefixes.count:
        return prefixes.rows.selectExpr("user_id AS a", "user_id AS b")

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        ordered_pairs = pairs.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        candidates = scratch.save(ordered_pairs.distinct()).rows
        empty_videos = "cast(array() AS array<bigint>) AS videos"
        return _verify_candidate_pairs(
            candidates.selectExpr("*", empty_videos), large_groups, visitors, min_videos
        )

    hot = find_hot_keys(prefixes.rows, ["gathering"], prefixes.count)
    eligible_accounts = visitors.filter(f"crowded_videos >= {min_videos}")
    sample_expr = "min_by(user_id, xxhash64(user_id, gathering))"
    sampled_pairs = with_group_totals(
        prefixes.rows, ["gathering"], hot, b=sample_expr
    ).select("user_id", "b")
    same_mask_pairs = with_group_totals(
        eligible_accounts, ["mask"], b="min(user_id)"
    ).select("user_id", "b")
    components = connected_components(
        verify_pairs(sampled_pairs.union(same_mask_pairs).toDF("a", "b"))
    )

    entries = eligible_accounts.join(
        components.toDF("user_id", "root"), "user_id", "left"
    ).selectExpr(
        "user_id",
        "struct(user_id, coalesce(root, user_id) AS root, hidden, mask) AS entry",
    )
    members = scratch.save(salted_join(prefixes.rows, entries, ["user_id"])).rows
    component_sizes = members.groupBy("gathering", "entry.root").count()
    largest_components = component_sizes.groupBy("gathering").agg(
        *alias_expressions(largest="max(struct(count, root)).root")
    )
    members_with_largest = salted_join(
        members, largest_components, ["gathering"], hot=hot
    )
    chunk_pairs = build_chunk_pairs(
        members_with_largest, "gathering", "entry", hot, is_guest="entry.root = largest"
    )
    max_overlap = f"{_count_shared_bits('one.mask', 'other.mask')} + least(one.hidden, other.hidden)"
    remaining_pairs = member_pairs(chunk_pairs).filter(
        f"one.root <> other.root AND {max_overlap} >= {min_videos}"
    )
    additional_edges = verify_pairs(
        remaining_pairs.selectExpr("one.user_id AS a", "other.user_id AS b")
    )
    return components.toDF("a", "b").union(additional_edges)


def _apply_prefix_filter(
    large_groups: DataFrame, min_videos: int, hot_users: HotKeys
) -> DataFrame:
    """Keep each account's groups, in ascending size order, while `min_videos` distinct videos remain.

    If two accounts share large groups on that many videos, both keep the smallest shared group.
    """

    def rank_largest_groups(df: DataFrame, hot: HotKeys) -> DataFrame:
        largest_per_video = df.groupBy("user_id", "gathering.video_id").agg(
            *aggregate_columns("max", "gathering")
        )
        return top_n_per_group(
            largest_per_video, ["user_id"], "gathering DESC", min_videos
        )

    ranked = apply_by_key(large_groups, ["user_id"], rank_largest_groups, hot_users)
    cutoffs = ranked.filter(f"rank = {min_videos}").selectExpr(
        "user_id", "gathering AS last"
    )
    with_cutoffs = salted_join(large_groups, cutoffs, ["user_id"], hot=hot_users)
    return with_cutoffs.filter("gathering <= last").drop("last")


def _count_shared_bits(mask: str, other: str) -> str:
    return f"({' + '.join(f'bit_count({mask}[{n}] & {other}[{n}])' for n in range(_MASK_WORDS))})"

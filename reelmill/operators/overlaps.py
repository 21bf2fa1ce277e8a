"""Exact set overlap and similarity joins on distinct, numeric (`set_id`, `element`) rows.

Joining on a very frequent element would pair up all the sets that contain it. Both searches avoid
generating pairs from such elements, but still count them in the overlap.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reelmill.functions.sql import aggregate_columns, alias_expressions
from reelmill.operators.graph import both_directions
from reelmill.operators.joins import salted_join
from reelmill.operators.pairs import (
    CHUNK_SIZE,
    MembershipStats,
    build_chunk_pairs,
    count_shared_groups,
    member_pairs,
)
from reelmill.operators.ranking import top_n_per_group
from reelmill.operators.running import (
    over_preceding,
    over_following,
    with_running_aggregates,
)
from reelmill.operators.skew import (
    HotKeys,
    apply_by_key,
    find_hot_keys,
    with_group_totals,
)
from reelmill.storage.scratch import MaterializedTable, Scratch, materialize

# A hub is an element in more than this many sets. The most frequent hubs each get one bit in a
# bitmask of up to 512 bytes per set; any remaining hubs are treated as regular elements.
HUB_SET_THRESHOLD = 1_000
MAX_HUBS = 4_096
# An element in at most this many sets generates few pairs, so it is counted even when optional.
RARE_SET_THRESHOLD = 200

# Number of blocks used to rank elements of equal frequency within a very large set.
_RANK_BLOCKS = 256
# Keeps floating-point error in a bound from excluding a pair that lies exactly on it.
_FLOAT_TOLERANCE = 1e-9


def find_top_overlaps(
    sets: DataFrame, count: int, min_shared: int, hub_threshold: int = HUB_SET_THRESHOLD
) -> DataFrame:
    """Return the top `count` sets `b` for each set `a` by `shared` elements, with their `rank`.

    Ties go to the smaller `b`. Pairs are generated from non-hub elements only. Each set's hubs are
    encoded as a bitmask, so shared hubs are counted with a bitwise AND, and pairs that share only
    hubs are found by comparing masks instead of sets.
    """
    set_table, hot_sets, hot_elements = _materialize_sets(
        sets, ids="approx_count_distinct(set_id)"
    )
    with_size = with_group_totals(set_table.rows, ["set_id"], hot_sets, size="count(*)")
    sets = with_size.filter(f"size >= {min_shared}")
    element_counts = Scratch(sets.sparkSession, "elements").save(
        set_table.rows.groupBy("element").count(),
        pairs="coalesce(sum(count / 2 * (count - 1)), 0)",
    )
    frequent_elements = element_counts.rows.filter(f"count > {hub_threshold}")
    hubs = dict(
        frequent_elements.orderBy("count", "element", ascending=False).take(MAX_HUBS)
    )
    pair_count = int(element_counts.metrics["pairs"]) - sum(
        math.comb(size, 2) for size in hubs.values()
    )
    stats = MembershipStats(set_table.metrics["ids"], pair_count, hot_sets)

    def select_top_pairs(pairs: DataFrame) -> DataFrame:
        eligible = pairs.select("a", "b", "shared").filter(f"shared >= {min_shared}")
        return top_n_per_group(eligible, ["a"], "shared DESC, b", count)

    if not hubs:
        pairs = count_shared_groups(
            sets, "element", "set_id", hot_elements, census=stats
        )
        return select_top_pairs(both_directions(pairs, "a", "b"))

    hub_list_sql = ", ".join(f"{hub}L" for hub in hubs)
    words = math.ceil(len(hubs) / 64)
    hub_bits = sets.sparkSession.sql(
        f"SELECT posexplode(array({hub_list_sql})) AS (bit, element)"
    )
    word_exprs = [
        f"bit_or(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0))"
        for word in range(words)
    ]
    hubs_by_set = set_table.rows.join(broadcast(hub_bits), "element").groupBy("set_id")
    masks = hubs_by_set.agg(
        *alias_expressions(mask=f"array({', '.join(word_exprs)})", hubs="count(*)")
    )
    masks = materialize(masks, "hub-masks")
    non_hub_rows = sets.filter(f"element NOT IN ({hub_list_sql})")
    pairs = count_shared_groups(
        non_hub_rows, "element", "set_id", hot_elements, census=stats
    )
    pairs = pairs.filter(f"shared >= {min_shared - len(hubs)}")
    for side in ("a", "b"):
        side_masks = masks.drop("hubs").toDF(side, f"mask_{side}")
        pairs = salted_join(pairs, side_masks, [side], "left", hot_sets.renamed(side))
    total_shared_sql = f"shared + coalesce({_shared_hub_count_sql('mask_a', 'mask_b', words)}, 0) AS shared"
    top_pairs = select_top_pairs(
        both_directions(pairs.selectExpr("a", "b", total_shared_sql), "a", "b")
    )
    if len(hubs) < min_shared:
        return top_pairs

    # Hub-only pairs cannot improve a set whose last-ranked overlap already exceeds its hub count.
    top_pairs = materialize(top_pairs, "best-pairs")
    cutoffs = top_pairs.filter(f"rank = {count}").selectExpr("a AS set_id", "shared")
    masks = masks.filter(f"hubs >= {min_shared}").join(cutoffs, "set_id", "left")
    masks = masks.selectExpr("set_id", "mask", "(shared > hubs) IS TRUE AS is_settled")
    hub_only_pairs = _top_hub_only_overlaps(
        masks, list(hubs.values()), count, min_shared
    )
    candidates = top_pairs.drop("rank").unionByName(hub_only_pairs)
    return select_top_pairs(
        candidates.groupBy("a", "b").agg(*aggregate_columns("max", "shared"))
    )


def _top_hub_only_overlaps(
    masks: DataFrame, hub_sizes: list[int], count: int, min_shared: int
) -> DataFrame:
    """Return the top matches by shared hubs alone for each set where `is_settled` is false.

    Sets with the same mask are interchangeable here, so only the smallest ids per mask can rank.
    Masks are compared in tiles, each of which returns only its top matches. Every pair of masks is
    compared once, unless hubs are sparse enough that comparing masks within each hub is cheaper.
    """
    words = math.ceil(len(hub_sizes) / 64)
    # Keep `count + 1` rows because a set can appear among the top matches of its own mask.
    smallest_ids = top_n_per_group(
        masks.drop("is_settled"), ["mask"], "set_id", count + 1
    ).drop("rank")
    distinct_masks = masks.groupBy("mask").agg(
        *aggregate_columns("min", "set_id", "is_settled")
    )
    distinct_masks = Scratch(masks.sparkSession, "masks").save(distinct_masks)
    hub_indices_sql = f"""filter(sequence(0, {len(hub_sizes) - 1}),
        bit -> bit_get(mask[bit div 64], bit % 64) = 1)"""
    groups_sql = (
        hub_indices_sql
        if sum(size**2 for size in hub_sizes) < distinct_masks.count**2
        else "array(0)"
    )
    memberships = distinct_masks.rows.selectExpr(
        "*", f"explode({groups_sql}) AS hub", "struct(set_id, mask) AS kind"
    )

    sort_key_sql = f"named_struct('lack', -{_shared_hub_count_sql('one.mask', 'k.mask', words)}, 'kind', k)"
    tile_top_sql = (
        f"slice(sort_array(transform(theirs, k -> {sort_key_sql})), 1, {count + 1})"
    )
    directions_sql = "slice(array((ours, theirs), (theirs AS ours, ours AS theirs)), 1, 1 + int(low < high))"
    mask_pairs = (
        build_chunk_pairs(
            memberships, "hub", "kind", chunk_size=4 * CHUNK_SIZE, is_guest="is_settled"
        )
        .selectExpr(f"inline({directions_sql})")
        .selectExpr("theirs", "explode(ours) AS one")
        .selectExpr(
            "one.mask AS mask_a", f"explode({tile_top_sql}.kind.mask) AS mask_b"
        )
        .union(distinct_masks.rows.select("mask", "mask"))
        .selectExpr(
            "*", f"{_shared_hub_count_sql('mask_a', 'mask_b', words)} AS shared"
        )
        .filter(f"shared >= {min_shared}")
        .distinct()
    )
    mask_pairs = materialize(mask_pairs, "mask-pairs")
    candidates = salted_join(mask_pairs, smallest_ids.toDF("mask_b", "b"), ["mask_b"])
    top_matches = top_n_per_group(candidates, ["mask_a"], "shared DESC, b", count + 1)
    pending_sets = masks.filter("NOT is_settled").selectExpr(
        "set_id AS a", "mask AS mask_a"
    )
    return (
        salted_join(pending_sets, top_matches, ["mask_a"])
        .filter("a <> b")
        .select("a", "b", "shared")
    )


def _shared_hub_count_sql(left_mask: str, other: str, words: int) -> str:
    return f"bigint({' + '.join(f'bit_count({left_mask}[{n}] & {other}[{n}])' for n in range(words))})"


def find_similar_sets(
    sets: DataFrame,
    threshold: float,
    min_size: int,
    rare_threshold: int = RARE_SET_THRESHOLD,
) -> DataFrame:
    """Return all sets `a` < `b` of at least `min_size` with Jaccard `similarity` >= `threshold`.

    Uses prefix filtering (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data
    Cleaning", 2006): with elements sorted by ascending frequency, two similar sets must overlap in
    their prefixes. Only pairs with enough prefix overlap are verified in full. The smaller set of
    a pair must match within an even shorter prefix (Xiao et al., 2008), so a frequent element past
    that prefix is probe-only (`is_guest`) and never pairs with another probe-only entry.
    """
    set_table, hot_sets, hot_elements = _materialize_sets(sets)
    sets = set_table.rows
    relaxed_threshold = threshold * (1 - _FLOAT_TOLERANCE)

    def suffix_length_sql(size: str) -> str:
        return f"(ceil({size} * {relaxed_threshold}D) - 1)"

    def rank_elements(df: DataFrame, hot: HotKeys) -> DataFrame:
        is_frequent = f"int(rarity.level div {_RANK_BLOCKS} > {rare_threshold})"
        running_counts = {
            "rarer": over_preceding("sum", "1"),
            "commoner": over_following("sum", "1"),
            "common": over_following("sum", is_frequent, inclusive=True),
        }
        return with_running_aggregates(
            df, ["set_id"], "rarity", hot, "rarity.level", **running_counts
        )

    level_sql = f"frequency * {_RANK_BLOCKS} + pmod(xxhash64(element), {_RANK_BLOCKS})"
    with_frequency = with_group_totals(
        sets, ["element"], hot_elements, frequency="count(*)"
    )
    with_rarity = with_frequency.selectExpr(
        "set_id", f"struct({level_sql} AS level, element) AS rarity"
    )
    if hot_sets:
        # Hot sets are ranked separately in two passes, each of which would recompute frequencies.
        with_rarity = materialize(with_rarity, "rated-elements")
    min_overlap_ratio = relaxed_threshold / (1 + threshold)
    index_suffix_sql = f"ceil(size * {2 * min_overlap_ratio}D) - 1"
    prefixes = (
        apply_by_key(with_rarity, ["set_id"], rank_elements, hot_sets)
        .selectExpr("*", "rarer + 1 + commoner AS size")
        .filter(f"size >= {min_size} AND commoner >= {suffix_length_sql('size')}")
        .selectExpr(
            "*",
            f"greatest({suffix_length_sql('size')}, least({index_suffix_sql}, common)) AS tail",
        )
        .selectExpr("rarity.element", "struct(size, set_id, tail, commoner) AS entry")
    )
    chunk_pairs = build_chunk_pairs(
        materialize(prefixes, "rare-elements"),
        "element",
        "entry",
        hot_elements,
        is_guest="entry.commoner < entry.tail",
    )

    # Entries sort by size first, so `a` is the smaller set of a pair. Any overlap beyond the prefix
    # matches lies in one of the two suffixes, and after the last prefix match in both sets.
    suffix_bound_sql = f"least(greatest(a.tail, {suffix_length_sql('b.size')}), a.commoner, b.commoner)"
    candidates = (
        member_pairs(chunk_pairs)
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b")
        .filter(f"a.commoner >= a.tail AND a.size >= b.size * {relaxed_threshold}D")
        .groupBy(
            *alias_expressions(
                set_id="a.set_id", other="b.set_id", sizes="a.size + b.size"
            )
        )
        .agg(*alias_expressions(at_most=f"count(*) + min({suffix_bound_sql})"))
        .filter(f"at_most >= sizes * {min_overlap_ratio}D")
    )
    # Spark cannot estimate the number of candidates, so materialize them to get their actual size.
    return (
        salted_join(
            sets, materialize(candidates, "candidates"), ["set_id"], hot=hot_sets
        )
        .join(sets.toDF("other", "element"), ["other", "element"])
        .groupBy(
            *alias_expressions(a="least(set_id, other)", b="greatest(set_id, other)")
        )
        .agg(
            *alias_expressions(
                shared="count(*)", similarity="count(*) / (max(sizes) - count(*))"
            )
        )
        .filter(f"similarity >= {threshold}D")
    )


def _materialize_sets(
    sets: DataFrame, **metrics: str
) -> tuple[MaterializedTable, HotKeys, HotKeys]:
    """Materialize the sets for reuse and return them with their hot set ids and hot elements."""
    table = Scratch(sets.sparkSession, "sets").save(
        sets.select("set_id", "element"), **metrics
    )
    return table, *[
        find_hot_keys(table.rows, [key], table.count) for key in table.rows.columns
    ]

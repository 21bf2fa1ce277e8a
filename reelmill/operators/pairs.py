"""Count the groups shared by each pair of members, in work units of bounded size.

A self-join on the group key would send a whole group, with work quadratic in its size, to one
task. Instead, each group is split into chunks, each pair of chunks is a separate unit of work,
and counts are partially aggregated before the shuffle.

With many members, a task rarely generates the same pair twice, so nearly every pair would still
be shuffled. In that case it is cheaper to shuffle adjacency lists by member and generate the
pairs in the task that counts them.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.sql import alias_expressions
from reelmill.operators.skew import (
    HotKeys,
    find_hot_keys,
    required_task_count,
    with_group_totals,
)
from reelmill.session import shuffle_partitions

CHUNK_SIZE = 256

# A pair is only two ids, so several fit in the memory of one typical row.
_PAIRS_PER_ROW = 4


class MembershipStats(NamedTuple):
    """Approximate counts of `members` and of `pairs` across all groups, plus the hot members."""

    members: int
    pairs: int
    hot_members: HotKeys


def count_shared_groups(
    memberships: DataFrame,
    group: str,
    member: str,
    hot: HotKeys | None = None,
    chunk_size: int = CHUNK_SIZE,
    census: MembershipStats | None = None,
) -> DataFrame:
    """Return each co-occurring member pair `a` < `b` with its number of `shared` groups.

    `memberships` must be unique on (group, member). Adjacency lists are shuffled instead of pairs
    if the statistics in `census` show that this is cheaper.
    """
    chunk_pairs = build_chunk_pairs(memberships, group, member, hot, chunk_size)
    if census and _should_shuffle_lists(chunk_pairs.sparkSession, census):
        return _count_pairs_by_member(chunk_pairs, census)
    pairs = member_pairs(chunk_pairs)
    grouped = pairs.groupBy(
        *alias_expressions(a="least(one, other)", b="greatest(one, other)")
    )
    return grouped.agg(*alias_expressions(shared="count(*)"))


def _should_shuffle_lists(spark: SparkSession, census: MembershipStats) -> bool:
    """Return whether the pairs need multiple tasks and each task sees a pair less than twice."""
    has_few_duplicates = census.pairs / shuffle_partitions(spark) < census.members**2
    return has_few_duplicates and required_task_count(spark, census.pairs) > 1


def _count_pairs_by_member(
    chunk_pairs: DataFrame, census: MembershipStats
) -> DataFrame:
    """Count pairs partitioned by their smaller member. Hot members are not repartitioned."""
    all_members_sql = (
        "posexplode(if(low = high, ours, concat(ours, theirs))) AS (place, a)"
    )
    same_chunk_sql = "slice(ours, place + 2, size(ours))"
    cross_chunk_sql = "filter(if(place < size(ours), theirs, ours), b -> b > a)"
    larger_members_sql = (
        f"if(low = high, {same_chunk_sql}, {cross_chunk_sql}) AS theirs"
    )
    adjacency_lists = chunk_pairs.selectExpr("*", all_members_sql).selectExpr(
        "a", larger_members_sql
    )

    def count_pairs(df: DataFrame) -> DataFrame:
        # Treat each adjacency list as a chunk pair: a single member and its neighbours.
        as_chunk_pairs = df.selectExpr(
            "a", "0 AS low", "1 AS high", "array(a) AS ours", "theirs"
        )
        pairs = member_pairs(as_chunk_pairs).groupBy("a", *alias_expressions(b="other"))
        return pairs.agg(*alias_expressions(shared="count(*)"))

    spark = chunk_pairs.sparkSession
    hot = census.hot_members.renamed("a")
    # Each task holds both the partial and final aggregates, so give it under half the usual data.
    task_count = max(
        3 * shuffle_partitions(spark),
        required_task_count(spark, census.pairs // _PAIRS_PER_ROW),
    )
    non_hot_counts = count_pairs(
        adjacency_lists.filter(f"NOT {hot.is_hot}").repartition(task_count, "a")
    )
    return (
        non_hot_counts.union(count_pairs(adjacency_lists.filter(hot.is_hot)))
        if hot
        else non_hot_counts
    )


def member_pairs(chunk_pairs: DataFrame) -> DataFrame:
    """Explode chunk pairs into member pairs `one`, `other`, emitting each pair once per group."""
    neighbours_sql = "if(low = high, slice(theirs, place + 2, size(theirs)), theirs)"
    exploded = chunk_pairs.selectExpr("*", "posexplode(ours) AS (place, one)")
    return exploded.selectExpr(
        chunk_pairs.columns[0], "one", f"explode({neighbours_sql}) AS other"
    )


def build_chunk_pairs(
    memberships: DataFrame,
    group: str,
    member: str,
    hot: HotKeys | None = None,
    chunk_size: int = CHUNK_SIZE,
    is_guest: str = "false",
) -> DataFrame:
    """Return each group's chunk pairs `low` <= `high`, with sorted members `ours` and `theirs`.

    Single-member groups produce no rows. Members matching `is_guest` are probe-only: they are
    paired with regular members but not with each other.
    """
    members = memberships.selectExpr(group, member, f"{is_guest} AS is_guest")
    hot = find_hot_keys(members, [group]) if hot is None else hot
    spark = memberships.sparkSession
    task_count = max(
        shuffle_partitions(spark), required_task_count(spark, hot.row_count)
    )
    size_exprs = {"hosts": "count_if(NOT is_guest)", "guests": "count_if(is_guest)"}
    # Chunks of probe-only members are numbered from -1 downwards.
    chunk_id_sql = f"if(is_guest, -1 - pmod(xxhash64({member}), guests), pmod(xxhash64({member}), hosts))"
    chunks = (
        with_group_totals(members, [group], hot, **size_exprs)
        .filter("hosts > 0 AND hosts + guests > 1")
        .selectExpr(
            *members.columns,
            *[f"ceil({name} / {chunk_size}) AS {name}" for name in size_exprs],
        )
        .groupBy(group, *size_exprs, *alias_expressions(chunk=chunk_id_sql))
        .agg(*alias_expressions(members=f"sort_array(collect_list({member}))"))
    )
    chunk_pair_keys = [group, "low", "high"]
    return (
        chunks.selectExpr(
            "*", "explode(sequence(if(chunk < 0, 0, -guests), hosts - 1)) AS met"
        )
        .selectExpr("*", "least(chunk, met) AS low", "greatest(chunk, met) AS high")
        # Chunk pairs are small but compute-heavy, so set the partition count explicitly.
        .repartition(task_count, *chunk_pair_keys)
        .groupBy(*chunk_pair_keys)
        .agg(
            *alias_expressions(
                ours="any_value(members) FILTER (WHERE chunk = low)",
                theirs="any_value(members) FILTER (WHERE chunk = high)",
            )
        )
    )

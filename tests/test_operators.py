"""Test the generic operators against plain Python reference results on skewed data."""

import re
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from reelmill.operators import graph, overlaps, ranking, running, validation
from reelmill.operators.joins import size_aware_join, lookup_join, salted_join
from reelmill.operators.merging import Merge
from reelmill.operators.pairs import MembershipStats, count_shared_groups, member_pairs
from reelmill.operators.skew import (
    HotKeys,
    apply_by_key,
    find_hot_keys,
    aggregate_subgroups,
    with_group_totals,
)
from tests import brute_force
from tests.support import (
    assert_rows,
    collect_row_multiset,
    rows_per_partition,
    get_shuffle_stats,
)

pytestmark = pytest.mark.usefixtures("everything_hot")


@pytest.mark.parametrize("key", ["id", "if(id < 100, 0, id)"])
def test_salted_join_scales_partitions_with_fact_rows(spark, task_rows, key):
    facts_df = spark.range(5_000).selectExpr("id", f"{key} AS key")
    joined_df = salted_join(facts_df, spark.range(5_000).toDF("key"), ["key"])
    partition_sizes = collect_row_multiset(
        joined_df.selectExpr("spark_partition_id()")
    ).values()
    assert sum(partition_sizes) == 5_000 and max(partition_sizes) <= 2 * task_rows


def test_null_fails_validation_including_last_rule(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (None, 0)], "a int, b int")
    rules = {"a": "a > 0", "b": "b > 0"}
    valid_df, rejected_df = validation.split(validation.apply_rules(df, rules))
    assert_rows(valid_df, [(1, 1)])
    assert_rows(rejected_df, [(1, None, "b"), (None, 0, "a,b")])


@pytest.fixture
def versions(spark):
    rows = [(1, 5, None), (1, 5, "a"), (1, 5, "a"), (1, 4, "z"), (2, 1, None)]
    return spark.createDataFrame(rows, "id int, time int, value string")


def test_merge_keeps_latest_row_and_prefers_non_null_on_ties(versions):
    latest_df = Merge.latest(versions.columns, ["id"], ["time"])(versions)
    assert_rows(latest_df, [(1, 5, "a"), (2, 1, None)])


def test_keep_latest_with_ties_preserves_ties_and_duplicates(versions):
    latest_df = ranking.keep_latest_with_ties(versions, ["id"], "time")
    assert_rows(latest_df, [(1, 5, None), (1, 5, "a"), (1, 5, "a"), (2, 1, None)])


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_upsert_with_and_without_broadcast(spark, versions, max_broadcast):
    merge = Merge.latest(versions.columns, ["id"], ["time"])
    target_df = spark.createDataFrame(
        [(2, 9, "kept"), (3, 0, "untouched")], versions.schema
    )
    merged_df = merge.into(target_df, versions, max_broadcast)
    assert_rows(merged_df, [(1, 5, "a"), (2, 9, "kept"), (3, 0, "untouched")])


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 0, and the null key is also hot."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 10 > 0, col("id") % 401)
    return spark.range(3_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [salted_join, lookup_join])
def test_skew_join_matches_plain_join(spark, facts, join, how):
    rows = [(0, "a"), (0, "b"), (5, "c"), (None, "d")]
    lookup_df = spark.createDataFrame(rows, "key long, v string")
    expected_df = facts.join(lookup_df, "key", how)
    assert collect_row_multiset(
        join(facts, lookup_df, ["key"], how)
    ) == collect_row_multiset(expected_df)


@pytest.mark.parametrize("join", [salted_join, lookup_join])
def test_skew_join_spreads_hot_key_across_partitions(spark, facts, join):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = join(facts, spark.range(401).toDF("key"), ["key"])
        partition_sizes = collect_row_multiset(joined_df.select(spark_partition_id()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(partition_sizes.values()) < 0.2 * partition_sizes.total()


def test_salted_join_rejects_mismatched_key_types(spark, facts):
    with pytest.raises(TypeError):
        salted_join(facts, spark.createDataFrame([(0,)], "key int"), ["key"])


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_size_aware_semi_join_with_and_without_broadcast(spark, facts, max_broadcast):
    matched_df = size_aware_join(
        facts, spark.range(2).toDF("key"), ["key"], "left_semi", max_broadcast
    )
    assert collect_row_multiset(matched_df.select("id")) == collect_row_multiset(
        facts.filter("key < 2").select("id")
    )


def test_total_hot_key_splits_are_bounded_by_task_count(spark, facts):
    hot_keys = find_hot_keys(facts, ["key"])
    assert_rows(facts.filter(hot_keys.is_hot).select("key").distinct(), [(0,), (None,)])
    assert 8 <= sum(hot_keys.parts_by_hash.values()) <= 64


def test_every_hot_key_is_split_when_many_keys_are_hot(spark):
    df = spark.range(36_000).selectExpr("id % 1200 AS key")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        hot_keys = find_hot_keys(df.coalesce(1), ["key"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_rows(df.selectExpr(hot_keys.parts).distinct(), [(3,)])


def test_group_totals_keep_hot_key_rows_in_multiple_partitions(spark, facts):
    non_null_df = facts.filter("key IS NOT NULL")
    group_sizes = collect_row_multiset(non_null_df.select("key"))
    totals_df = with_group_totals(non_null_df, ["key"], size="count(*)")
    expected = [
        (row_id, key, group_sizes[(key,)]) for row_id, key in non_null_df.collect()
    ]
    assert_rows(totals_df.select("id", "key", "size"), expected)
    assert (
        len(
            collect_row_multiset(
                totals_df.filter("key = 0").select(spark_partition_id())
            )
        )
        > 1
    )


def test_hot_key_subgroups_are_preaggregated_before_shuffle(spark, task_rows):
    df = spark.range(0, 5_000, 1, 4).selectExpr("0 AS key", "least(id, 3) AS second")

    def count_subgroups(subset_df, is_hot):
        return aggregate_subgroups(subset_df, ["key", "second"], is_hot, count("*"))

    totals_df = apply_by_key(df, ["key"], count_subgroups)
    assert_rows(totals_df, [(0, 0, 1), (0, 1, 1), (0, 2, 1), (0, 3, 4_997)])
    assert max(rows_per_partition(totals_df)) <= 1


@pytest.mark.parametrize("cut", ["no key", "hot keys", "all keys"])
def test_running_aggregates_are_independent_of_key_splitting(spark, cut):
    rng = Random(0)
    times = rng.sample(range(-200_000, 400_000, 2_400), 150)
    rows = [
        (rng.choice([0, time // 2_400 % 20]), time, rng.choice([None, 1, 5, -2]))
        for time in times
    ]
    df = spark.createDataFrame(rows, "key long, time long, value long")

    def add_running_aggregates(subset_df, in_blocks):
        return running.with_running_aggregates(
            subset_df,
            ["key"],
            "time",
            in_blocks,
            before=running.over_preceding("sum", "value"),
            after=running.over_following("sum", "value"),
            highest=running.over_preceding("max", "value"),
            lowest=running.over_following("min", "value"),
        )

    if cut == "hot keys":
        result_df = apply_by_key(df, ["key"], add_running_aggregates)
    else:
        result_df = add_running_aggregates(df, cut == "all keys")

    def get_expected_row(key, time, value):
        non_null = [(t, v) for k, t, v in rows if k == key and v is not None]
        before = [v for t, v in non_null if t < time]
        after = [v for t, v in non_null if t > time]
        extremes = max(before, default=None), min(after, default=None)
        return key, time, value, sum(before), sum(after), *extremes

    assert_rows(result_df, [get_expected_row(*row) for row in rows])


def generate_random_sets(seed):
    """Generate sets of rare elements and five frequent ones (hubs), with some near-duplicates."""
    rng = Random(seed)
    sets = {
        set_id: {hub for hub in range(5) if rng.random() < 0.7}
        | set(rng.sample(range(5, 150), rng.choice([0, 0, 2, 6, 12])))
        for set_id in range(60)
    }
    near_duplicates = {
        100 + set_id: set(list(sets[set_id])[set_id % 3 :]) | {200 + set_id}
        for set_id in range(20)
    }
    return sets | near_duplicates


def create_sets_df(spark, sets):
    rows = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    return spark.createDataFrame(rows, "set_id long, element long")


@pytest.mark.parametrize("chunk_size", [1, 7, 1_000])
def test_shared_group_counts_are_independent_of_chunk_size(spark, chunk_size):
    sets = generate_random_sets(0)
    counts_df = count_shared_groups(
        create_sets_df(spark, sets), "element", "set_id", chunk_size=chunk_size
    )
    pairs = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)]
    assert_rows(counts_df, [pair for pair in pairs if pair[2]])


@pytest.mark.usefixtures("task_rows")
@pytest.mark.parametrize("chunk_size", [1, 7, 1_000])
def test_adjacency_list_counts_match_pairwise_counts_on_edge_cases(spark, chunk_size):
    sets = generate_random_sets(0) | {
        -(2**63): set(range(150)),
        50: set(range(150)),
        2**63 - 1: {0, 1},
    }
    with_nulls = {None: {0, 1}, 1: {None}, 2: {None}}
    duplicates = {50: {0, 7}, 2**63 - 1: {0}}
    df = create_sets_df(spark, sets).union(
        create_sets_df(spark, with_nulls | duplicates)
    )
    stats = MembershipStats(
        members=80, pairs=10_000, hot_members=find_hot_keys(df, ["set_id"])
    )
    assert stats.hot_members
    counts_df = count_shared_groups(
        df, "element", "set_id", chunk_size=chunk_size, census=stats
    )
    assert collect_row_multiset(counts_df) == collect_row_multiset(
        count_shared_groups(df, "element", "set_id")
    )
    assert_rows(count_shared_groups(df.limit(0), "element", "set_id", census=stats), [])


def test_pair_counting_scales_partitions_with_pair_count(spark, task_rows):
    df = spark.range(2_000).selectExpr("id div 40 AS team", "id AS player")
    stats = MembershipStats(
        members=2_000, pairs=39_000, hot_members=HotKeys(("player",), {})
    )
    counts_df = count_shared_groups(df, "team", "player", census=stats)
    partition_sizes = collect_row_multiset(
        counts_df.selectExpr("spark_partition_id()")
    ).values()
    assert sum(partition_sizes) == stats.pairs and max(partition_sizes) <= 8 * task_rows


@pytest.mark.usefixtures("task_rows")
def test_single_occurrence_pairs_are_not_shuffled_individually(spark):
    grid = [(x, y) for x in range(40) for y in range(40)]
    sets = {40 * x + y: {x, 100 + y, 200 + (x + y) % 40} for x, y in grid} | {
        -1: {0, 100, 200}
    }
    top_overlaps_df = overlaps.find_top_overlaps(create_sets_df(spark, sets), 5, 3)
    assert_rows(top_overlaps_df, [(-1, 1, 0, 3), (0, 1, -1, 3)])
    assert max(row_count for row_count, _ in get_shuffle_stats(top_overlaps_df)) <= sum(
        map(len, sets.values())
    )


@pytest.mark.usefixtures("task_rows")
def test_low_cardinality_pairs_are_preaggregated_before_shuffle(spark):
    df = spark.range(5_000).selectExpr("id div 5 AS team", "id % 5 AS player")
    stats = MembershipStats(
        members=5, pairs=10_000, hot_members=HotKeys(("player",), {})
    )
    counts_df = count_shared_groups(df, "team", "player", census=stats)
    assert_rows(counts_df, [(a, b, 1_000) for a, b in combinations(range(5), 2)])
    (shuffled_rows, _), (_, pairing_tasks), *_ = get_shuffle_stats(counts_df)
    assert shuffled_rows <= 10 * pairing_tasks


@pytest.mark.parametrize(
    "sets, hub_sets, max_hubs",
    [
        pytest.param(generate_random_sets(1), 1, 10, id="too many hubs"),
        pytest.param(generate_random_sets(1), 1, 1_000, id="masks of several words"),
        pytest.param(
            {n: set(range(n, n + 6)) for n in range(90)}, 1, 1_000, id="sparse hubs"
        ),
        pytest.param(generate_random_sets(1), 20, 1_000, id="five hubs"),
        pytest.param(generate_random_sets(1), 1_000, 1_000, id="no hubs"),
    ],
)
def test_top_overlaps_match_brute_force(spark, monkeypatch, sets, hub_sets, max_hubs):
    monkeypatch.setattr(overlaps, "MAX_HUBS", max_hubs)
    candidates_by_set = brute_force.group_values_by_key(
        (a, (-len(sets[a] & sets[b]), b))
        for a, b in permutations(sets, 2)
        if len(sets[a] & sets[b]) >= 3
    )
    expected = [
        (a, rank, b, -negated_overlap)
        for a, candidates in candidates_by_set.items()
        for rank, (negated_overlap, b) in enumerate(sorted(candidates)[:4], 1)
    ]
    assert_rows(
        overlaps.find_top_overlaps(create_sets_df(spark, sets), 4, 3, hub_sets),
        expected,
    )


@pytest.mark.parametrize(
    "threshold, rare_sets", [(0.3, 3), (0.5, 0), (0.5, 200), (1.0, 3)]
)
def test_similar_sets_match_brute_force_jaccard(spark, threshold, rare_sets):
    sets = generate_random_sets(2)
    eligible_ids = sorted(set_id for set_id in sets if len(sets[set_id]) >= 4)
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(eligible_ids, 2)
    ]
    expected = [pair for pair in pairs if pair[3] >= threshold]
    assert expected
    assert_rows(
        overlaps.find_similar_sets(
            create_sets_df(spark, sets), threshold, 4, rare_sets
        ),
        expected,
    )


def test_elements_common_to_all_sets_generate_no_candidate_pairs(spark, monkeypatch):
    pair_counts = []

    def member_pairs_spy(df):
        pair_counts.append(member_pairs(df).count())
        return member_pairs(df)

    monkeypatch.setattr(overlaps, "member_pairs", member_pairs_spy)
    sets = {set_id: {-1, -2, -3, 2 * set_id, 2 * set_id + 1} for set_id in range(2_000)}
    assert_rows(overlaps.find_similar_sets(create_sets_df(spark, sets), 0.5, 5), [])
    assert pair_counts == [0]


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = Random(0).sample(range(-50, 150), 200)
    star = [(2**63 - 1, leaf) for leaf in range(1_000, 1_100)]
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), *star, (500, 500)], "a long, b long"
    )
    expected = [(node, -50) for node in range(-49, 150)]
    expected += [(node, 1_000) for node in [*range(1_001, 1_100), 2**63 - 1]]
    assert_rows(graph.connected_components(edges_df), expected)


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_k_core_iteratively_prunes_low_degree_nodes(spark, max_broadcast):
    triangle = [(1, 2), (2, 3), (1, 3)]
    tail = [(3, 4), (4, 5), (5, 6)]
    leaves = [(6, leaf) for leaf in range(10, 40)]
    edges_df = spark.createDataFrame(triangle + tail + leaves, "a long, b long")
    assert_rows(graph.k_core(edges_df, 2, max_broadcast), [(1, 2), (2, 2), (3, 2)])


def test_k_core_prunes_edge_partitions_when_few_nodes_are_dropped(spark, monkeypatch):
    plans = []
    original_salted_join = graph.salted_join

    def salted_join_spy(directed_edges_df, *args):
        plans.append(directed_edges_df._jdf.queryExecution().executedPlan().toString())
        return original_salted_join(directed_edges_df, *args)

    monkeypatch.setattr(graph, "salted_join", salted_join_spy)
    edges_df = spark.createDataFrame(
        [*combinations(range(6), 2), (5, 6), (6, 7)], "a long, b long"
    )
    core_df = graph.k_core(edges_df, 2, max_broadcast=0, edges_per_bucket=2)
    assert_rows(core_df, [(node, 5) for node in range(6)])
    assert len(plans) == 2
    assert all(re.search(r"PartitionFilters: \[[^]]*bucket", plan) for plan in plans)


def test_k_core_scans_fewer_edges_in_later_iterations(spark, monkeypatch):
    scanned_edge_counts = []
    original_both_directions = graph.both_directions

    def both_directions_spy(edges_df, *endpoint_cols):
        scanned_edge_counts.append(edges_df.count())
        return original_both_directions(edges_df, *endpoint_cols)

    monkeypatch.setattr(graph, "both_directions", both_directions_spy)
    edges = [(1, 2), (2, 3), (1, 3), (3, 4), *[(4, leaf) for leaf in range(10, 40)]]
    graph.k_core(spark.createDataFrame(edges, "a long, b long"), 2)
    assert scanned_edge_counts == [34, 34, 4]

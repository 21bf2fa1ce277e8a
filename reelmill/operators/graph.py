"""Iterative graph algorithms on tables of edges.

Iterations are saved to shared scratch space. That keeps plans short, survives the loss of
executors, and measures what the next iteration needs during the same write.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from reelmill.functions.sql import aggregate_columns, alias_expressions
from reelmill.operators.joins import MAX_BROADCAST_KEYS, salted_join
from reelmill.operators.skew import (
    HotKeys,
    find_keys_above_task_share,
    find_hot_keys,
    with_group_totals,
)
from reelmill.storage.scratch import MaterializedTable, Scratch

_STEPS_PER_CHECKPOINT = 4
_REWRITE_THRESHOLD = 0.75

EDGES_PER_BUCKET = 2_000_000
_MAX_BUCKETS = 4_096


def both_directions(edges: DataFrame, one: str, other: str) -> DataFrame:
    """Each row as it is, and again with its two ends swapped."""
    rest = [name for name in edges.columns if name not in (one, other)]
    return edges.selectExpr(
        f"stack(2, {one}, {other}, {other}, {one}) AS ({one}, {other})", *rest
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """For numeric edges `a`, `b`: each `node` that is connected to a smaller one, and its `root`.

    The root is the smallest node of the component. Large-star and small-star steps alternate
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), so a chain shrinks
    by a factor in each iteration and no component is ever gathered in one place.
    """
    scratch = Scratch(edges.sparkSession, "components")

    def save(links: DataFrame) -> MaterializedTable:
        weight = "sum(cast(node AS decimal(20, 0)) + root)"
        return scratch.save(links.filter("node <> root").distinct(), weight=weight)

    links = save(edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root"))
    while True:
        shortened = save(_run_star_steps(links))
        scratch.release(links)
        # A step can only merge links or lower an end, so equal totals mean that none changed.
        if (shortened.count, shortened.metrics) == (links.count, links.metrics):
            return shortened.rows
        links = shortened


def _run_star_steps(links: MaterializedTable) -> DataFrame:
    """Point each link at its root's smallest neighbour; then join all roots of a node."""
    arcs = both_directions(links.rows, "node", "root")
    hot = find_keys_above_task_share(arcs, ["root"], 2 * links.count)
    moved = (
        with_group_totals(arcs, ["root"], hot, smallest="min(least(node, root))")
        .filter("node > root")
        .selectExpr("node", "smallest AS root")
    )
    hung = with_group_totals(moved, ["node"], hot.renamed("node"), smallest="min(root)")
    return hung.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def k_core(
    edges: DataFrame,
    k: int,
    max_broadcast: int = MAX_BROADCAST_KEYS,
    edges_per_bucket: int = EDGES_PER_BUCKET,
) -> DataFrame:
    """For distinct undirected edges `a`, `b`: each `node` of the k-core and its `degree` in it.

    An iteration drops the nodes below `k` and lowers their neighbours' degrees; unless those nodes
    are very many, that takes a scan of the edges but no shuffle. The edges are written anew
    whenever a quarter of them are gone, so later iterations scan fewer. Once only a few nodes drop
    at a time, the edges are filed in buckets by each end, and only those nodes' buckets are read.
    """
    scratch = Scratch(edges.sparkSession, "core")
    stored = scratch.save(edges.select("a", "b"))
    is_filed = False
    buckets = min(stored.count // edges_per_bucket + 1, _MAX_BUCKETS)

    def bucket(node: str) -> str:
        return f"pmod(xxhash64({node}), {buckets})"

    def save(degrees: DataFrame) -> MaterializedTable:
        needed = f"collect_set(if(degree < {k}, {bucket('node')}, NULL))"
        weak = f"count_if(degree < {k})"
        return scratch.save(degrees, weak=weak, ends="sum(degree)", needed=needed)

    def ending_in(rows: DataFrame, end: str, nodes: DataFrame, count: int) -> DataFrame:
        ends = nodes.selectExpr(f"node AS {end}")
        if count <= max_broadcast:
            return rows.join(broadcast(ends), end, "left_semi")
        return salted_join(rows, ends, [end], "left_semi")

    nodes = save(
        both_directions(stored.rows, "a", "b")
        .groupBy("a")
        .count()
        .toDF("node", "degree")
    )
    while weak_count := nodes.metrics["weak"]:
        if (
            not is_filed
            and nodes.metrics["ends"] / 2 <= _REWRITE_THRESHOLD * stored.count
        ):
            remaining = stored.rows
            for end in ("a", "b"):
                remaining = ending_in(remaining, end, nodes.rows, nodes.count)
            outdated, stored = stored, scratch.save(remaining)
            scratch.release(outdated)
        arcs = stored.rows if is_filed else both_directions(stored.rows, "a", "b")
        if not is_filed and 4 * len(nodes.metrics["needed"]) <= buckets:
            filed = arcs.selectExpr("*", f"{bucket('b')} AS bucket").hint(
                "rebalance", "bucket"
            )
            outdated = stored
            stored = scratch.save(filed, ["bucket"])
            is_filed = True
            scratch.release(outdated)
        if is_filed:
            arcs = stored.rows.filter(col("bucket").isin(nodes.metrics["needed"]))
        cut = ending_in(arcs, "b", nodes.rows.filter(f"degree < {k}"), weak_count)
        changes = nodes.rows.filter(f"degree >= {k}").union(cut.selectExpr("a", "-1"))
        degrees = (
            changes.groupBy("node")
            .agg(*aggregate_columns("sum", "degree"))
            .filter("degree > 0")
        )
        previous, nodes = nodes, save(degrees)
        scratch.release(previous)
    scratch.release(stored)
    return nodes.rows


def page_rank(links: DataFrame, iterations: int, damping: float) -> DataFrame:
    """For distinct links `source`, `target`: each `node`, its `in_links` and its `score`.

    Nodes without outgoing links share their score among all nodes, so scores add up to 1.

    Every iteration gives all nodes an equal grant, and a score is the sum of what has reached the
    node from each grant. So a single grant of 1 is followed along the links, and its steps are
    weighted afterwards. No step then waits for a total, and after the first only nodes with
    incoming links have anything to pass on.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    scratch = Scratch(links.sparkSession, "rank")
    stored = scratch.save(links)
    hot = find_hot_keys(stored.rows, ["source"], stored.count)
    counted = with_group_totals(stored.rows, ["source"], hot, out_links="count(*)")
    share = f"{damping}D / out_links AS share"
    shares = scratch.save(counted.selectExpr("source", "target", share)).rows
    scratch.release(stored)
    ends = shares.selectExpr(
        "stack(2, source, 0, 0D, target, 1, share) AS (node, in_links, mass)"
    )
    first_step = ends.groupBy("node").agg(*aggregate_columns("sum", "in_links", "mass"))
    nodes = scratch.save(first_step, mass="sum(mass)")

    reached = nodes.rows.filter("in_links > 0")
    relays = salted_join(
        shares, reached.selectExpr("node AS source"), ["source"], "semi", hot
    )
    arrivals = [nodes.rows.selectExpr("*", "1 AS step")]
    totals = [nodes.metrics["mass"]]
    for saved in _propagate_mass(
        scratch.save(relays).rows, reached, iterations, hot, scratch
    ):
        arrivals.append(saved.rows.selectExpr("node", "0 AS in_links", "mass", "step"))
        totals.extend(saved.metrics[step] for step in sorted(saved.metrics, key=int))

    grants = f"array({', '.join(f'{grant}D' for grant in _compute_base_scores(totals, nodes.count or 1))})"
    score = f"{grants}[0] + sum({grants}[step] * mass)"
    per_node = reduce(DataFrame.union, arrivals).groupBy("node")
    return per_node.agg(*alias_expressions(in_links="sum(in_links)", score=score))


def _propagate_mass(
    relays: DataFrame,
    reached: DataFrame,
    last_step: int,
    hot: HotKeys,
    scratch: Scratch,
) -> Iterator[MaterializedTable]:
    """The `mass` that reaches each `node` in each `step` from the second on, with step totals."""
    # Joins would add these filters here and there. Stated once, the steps share one shuffle.
    relays = relays.filter("source IS NOT NULL AND target IS NOT NULL")
    for first in range(2, last_step + 1, _STEPS_PER_CHECKPOINT):
        steps, arrivals = (
            range(first, min(first + _STEPS_PER_CHECKPOINT, last_step + 1)),
            [],
        )
        for step in steps:
            senders = reached.selectExpr("node AS source", "mass")
            reached = (
                salted_join(relays, senders, ["source"], hot=hot)
                .groupBy(*alias_expressions(node="target"))
                .agg(*alias_expressions(mass="sum(mass * share)"))
            )
            arrivals.append(reached.selectExpr("*", f"{step} AS step"))
        totals = {str(step): f"sum(if(step = {step}, mass, 0))" for step in steps}
        saved = scratch.save(reduce(DataFrame.union, arrivals), **totals)
        yield saved
        reached = saved.rows.filter(f"step = {steps[-1]}")


def _compute_base_scores(
    totals: Sequence[float | None], node_count: int
) -> list[float]:
    """Each iteration's grant, the last first: whatever it takes to bring all scores to 1."""
    grants = [1 / node_count]
    for _ in totals:
        under_way = sum(grant * (total or 0.0) for grant, total in zip(grants, totals))
        grants.insert(0, (1 - under_way) / node_count)
    return grants

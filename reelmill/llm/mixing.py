"""Mix sources to target weights, fitting whole documents to each source's budget.

Each source is repeated for as many full epochs as its target allows. The remaining budget is a
subset-sum problem over a histogram of exact document lengths, which stays small regardless of the
number of documents. The solution gives the number of documents to sample at each length, and a
seeded shuffle selects them.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from reelmill.functions.sql import alias_expressions
from reelmill.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    pack_rows,
    unpack_rows,
    with_shuffled_positions,
)
from reelmill.operators.joins import lookup_join
from reelmill.operators.running import over_preceding, with_running_aggregates
from reelmill.operators.skew import find_keys_above_task_share
from reelmill.schemas import LONG, schema
from reelmill.session import shuffle_partitions
from reelmill.storage.scratch import Scratch, materialize

WORD_COUNT = f"regexp_count(text, {WORD_PATTERN})"

# The knapsack gets this much of a budget, plus twice the longest document. The rest is first split
# proportionally across lengths, which bounds the DP table and preserves the length distribution.
_MAX_KNAPSACK_TOKENS = 2**16

# Wrapping the source in a struct makes the join key null-safe.
_SOURCE_KEY = "struct(source) AS origin"


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last.

    There can be as many sources as web hosts, so they are range-partitioned and numbered in parallel.
    """
    sources_df = (
        docs.select("source").distinct().repartitionByRange(asc_nulls_last("source"))
    )
    keyed_df = sources_df.selectExpr(
        "*", "0 AS mix", "struct(source IS NULL AS last, source) AS name"
    )
    # Spark resamples the range boundaries on every evaluation, so materialize before reuse.
    partitioned_df = materialize(
        keyed_df.withColumn("part", spark_partition_id()), "sources"
    )
    numbered_df = with_running_aggregates(
        partitioned_df, ["mix"], "name", True, "part", turn=over_preceding("sum", "1")
    )
    weights_expr = f"array({', '.join(f'{float(weight)}D' for weight in weight_cycle)})"
    return numbered_df.selectExpr(
        "source", f"{weights_expr}[turn % {len(weight_cycle)}] AS weight"
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    size_expr: str = WORD_COUNT,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc`, `source`, `size`, `source_size`, `target` and number of `copies`.

    `budget`, by default the total size of all documents, is split across sources according to
    `weights` (`source`, `weight`). Each target is capped at `max_epochs` times its source's size,
    and the excess is redistributed. A source deviates from its target only when whole documents do
    not fit, and by at most half the size of its longest document.

    Null is treated as a regular source, and a source without a weight gets no budget. A null size
    counts as 0, and such rows are only included in full epochs. Duplicate rows count separately.
    The plan is deterministic for the same rows and seed, regardless of partitioning.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    sized_df = docs.selectExpr(
        f"{DOC_KEY} AS doc", _SOURCE_KEY, f"bigint(coalesce({size_expr}, 0)) AS size"
    )
    doc_sizes = scratch.save(sized_df, size="coalesce(sum(size), 0)")
    histogram = scratch.save(
        doc_sizes.rows.groupBy("origin", "size").agg(
            *alias_expressions(documents="count(*)")
        )
    )

    source_sizes = histogram.rows.groupBy("origin").agg(
        *alias_expressions(source_size="sum(size * documents)")
    )
    source_weights = weights.groupBy(*alias_expressions(origin="struct(source)")).agg(
        *alias_expressions(given="sum(weight)")
    )
    weighted_df = source_sizes.join(source_weights, "origin", "left")
    sources_df = scratch.save(
        weighted_df.selectExpr("*", "double(greatest(given, 0)) AS weight")
    ).rows
    targets_df = _with_targets(
        sources_df, doc_sizes.metrics["size"] if budget is None else budget, max_epochs
    )

    per_length_df = histogram.rows.join(targets_df, "origin").select(
        "origin.source", "size", "source_size", "target", "documents"
    )
    quota_schema = schema(per_length_df.schema, epochs=LONG, extra=LONG)
    quotas_df = scratch.save(
        per_length_df.groupBy("source").applyInArrow(_fit_source, quota_schema)
    ).rows
    join_keys = ["origin", "size"]
    hot_keys = find_keys_above_task_share(doc_sizes.rows, join_keys, doc_sizes.count)
    joined_df = lookup_join(
        doc_sizes.rows, quotas_df.selectExpr("*", _SOURCE_KEY), join_keys, hot=hot_keys
    )
    shuffled_df = with_shuffled_positions(
        joined_df, join_keys, seed, shuffle_partitions(docs.sparkSession)
    )
    copies_expr = "int(epochs) + int(place < extra) AS copies"
    return shuffled_df.selectExpr(
        "doc", "source", "size", "source_size", "target", copies_expr
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate rows as planned. Rows with the same id, text and source are interchangeable."""
    join_keys = ["doc", "origin"]
    selected_df = plan.filter("copies > 0").selectExpr("doc", _SOURCE_KEY, "copies")
    totals_df = selected_df.groupBy(*join_keys).agg(
        *alias_expressions(copies="sum(copies)")
    )
    joined_df = (
        pack_rows(docs, _SOURCE_KEY)
        .dropDuplicates(join_keys)
        .join(totals_df, join_keys)
    )
    return unpack_rows(joined_df.selectExpr("row", "explode(sequence(1, copies))"))


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return the document count per size whose total is closest to `budget`. Sizes must ascend."""
    total_size = int(sizes @ counts)
    bulk_budget = max(budget - _MAX_KNAPSACK_TOKENS - 2 * int(sizes[-1]), 0)
    selected = np.zeros_like(counts)
    cumulative_size = 0
    allocated = 0
    # Carry the rounding remainder at each length over to the shorter lengths.
    for idx in reversed(np.flatnonzero(sizes)):
        size, count = int(sizes[idx]), int(counts[idx])
        cumulative_size += size * count
        selected[idx] = min(
            count, (cumulative_size * bulk_budget // total_size - allocated) // size
        )
        allocated += size * int(selected[idx])
    return selected + _bounded_knapsack(sizes, counts - selected, budget - allocated)


def _bounded_knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return the counts whose total size is closest to `budget`. Ties go to the smaller total."""
    capacity = 2 * budget
    # Binary decomposition: items of 1, 2, 4, ... documents can add up to any count.
    items = []
    for size_idx in np.flatnonzero(sizes):
        remaining = min(counts[size_idx], capacity // sizes[size_idx])
        multiplier = 1
        while remaining > 0:
            items.append((size_idx, min(multiplier, remaining)))
            remaining = remaining - multiplier
            multiplier = 2 * multiplier

    reachable = np.zeros(capacity + 1, bool)
    reachable[0] = True
    last_item = np.zeros(capacity + 1, np.int32)
    max_total = 0
    # Shuffle the items to avoid a bias towards short or long documents.
    for item_idx in np.random.RandomState(0).permutation(len(items)):
        if reachable[budget]:
            break
        size_idx, count = items[item_idx]
        weight = sizes[size_idx] * count
        max_total += weight
        window = reachable[: max_total + 1]
        new_totals = np.flatnonzero(window[:-weight] & ~window[weight:]) + weight
        reachable[new_totals], last_item[new_totals] = True, item_idx

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    selected = np.zeros_like(counts)
    while total:
        size_idx, count = items[last_item[total]]
        selected[size_idx] += count
        total -= sizes[size_idx] * count
    return selected


def _fit_source(histogram: pa.Table) -> pa.Table:
    """Add a source's number of full `epochs` and the number of `extra` documents per length."""
    histogram = histogram.sort_by("size")
    target = histogram["target"][0].as_py()
    source_size = histogram["source_size"][0].as_py()
    epochs, remainder = divmod(round(target), source_size or 1)
    extra = fit_budget(
        histogram["size"].to_numpy(), histogram["documents"].to_numpy(), remainder
    )
    with_epochs = histogram.append_column("epochs", [np.full(len(extra), epochs)])
    return with_epochs.append_column("extra", [extra])


def _with_targets(sources_df: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add each source's `target`, redistributing the excess of capped sources (water-filling)."""
    cap_expr = f"source_size * {max_epochs}"
    size_per_weight = 0.0
    while True:
        is_capped = f"{cap_expr} <= weight * {size_per_weight}D"
        capped_size, uncapped_weight = sources_df.selectExpr(
            f"sum(if({is_capped}, {cap_expr}, 0))", f"sum(if({is_capped}, 0, weight))"
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_size) / uncapped_weight <= size_per_weight
        ):
            return sources_df.selectExpr(
                "*", f"least({cap_expr}, weight * {size_per_weight}D) AS target"
            )
        size_per_weight = (budget - capped_size) / uncapped_weight

"""Approximate nearest neighbour search by inner product, with one vantage-point tree per shard.

Vectors are sharded by a hash that includes their id, and duplicate rows are stored once with a
count, so neither duplicate vectors nor duplicate rows skew a shard. The index is a plain table that
can be persisted and reused. A search pairs every shard with every block of queries, both of bounded
size, and merges the top results from all shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.sql import alias_expressions
from reelmill.llm.vantage_tree import VantagePointTree, build_tree, search_tree

# Approximate number of vector components per shard and per query block. Each side is replicated
# across the other, so the shuffle is cheapest when the two sizes are equal.
SHARD_COMPONENTS = BLOCK_COMPONENTS = 2**20
LEAF_SIZE = 256

_INDEX_SCHEMA = """id bigint, times bigint, width int, shard int,
    vector array<double>, vantage bigint, radius double, place bigint"""
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


def build_index(
    embeddings: DataFrame,
    shard_components: int = SHARD_COMPONENTS,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Build the trees over `vec_id` and `embedding`, returned as a table with one row per vector.

    Rows with a null id are skipped, as are vectors that are null, empty or all zero or that contain
    a null or non-finite value. Duplicate rows are stored once, with their count in `times`.
    """

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard, positions = shard.sort_by("id"), np.arange(len(shard))
        tree = build_tree(positions, _to_matrix(shard), leaf_size)
        offsets = np.arange(len(shard) + 1, dtype=np.int32) * tree.vectors.shape[1]
        return (
            shard.select(["id", "times", "width", "shard"])
            .take(tree.ids)
            .append_column(
                "vector", pa.ListArray.from_arrays(offsets, tree.vectors.ravel())
            )
            .append_column("vantage", [tree.vantages])
            .append_column("radius", [tree.radii])
            .append_column("place", [positions])
        )

    vectors_df, _ = _partition_vectors(embeddings, "shard", shard_components)
    return vectors_df.groupBy("width", "shard").applyInArrow(
        build_shard_index, _INDEX_SCHEMA
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    count: int = 20,
    relaxation: float = 2.0,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to `count` neighbours per `query_id`, with one-based `rank`, `vec_id` and `score`.

    The score is the exact inner product, and ties go to the smaller id. A `relaxation` of 1 gives
    the exact neighbours; larger values prune more of each tree and may reduce recall.

    Queries have the same columns as embeddings, and invalid rows are skipped in the same way. A
    query is compared with vectors of the same dimension, except those with its own id. Duplicate
    queries are searched once, different queries with the same id share one ranking, and a duplicate
    index row takes one rank per occurrence. `index` is read twice, so materialize it first.
    """
    if relaxation < 1:
        raise ValueError("relaxation must be at least 1")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        columns = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if len(shard) and len(block):
            shard = shard.sort_by("place")
            ids, vantages, radii = (
                shard[name].to_numpy() for name in ("id", "vantage", "radius")
            )
            tree = VantagePointTree(ids, _to_matrix(shard), vantages, radii)
            matches = search_tree(
                tree, block["id"].to_numpy(), _to_matrix(block), count, relaxation
            )
            repeats = np.minimum(shard["times"].to_numpy()[matches.places], count)
            columns = [
                np.repeat(column, repeats)
                for column in (matches.queries, matches.ids, matches.scores)
            ]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    queries_df, num_blocks = _partition_vectors(queries, "block", block_components)
    group_keys = ["width", "shard", "block"]

    def replicate_and_group(df: DataFrame, replica_col: str, num_replicas: int):
        # Groups are small but CPU-heavy, so set the partition count instead of sizing by bytes.
        num_partitions = min(
            num_shards * num_blocks,
            4 * index.sparkSession.sparkContext.defaultParallelism,
        )
        replicated_df = df.selectExpr(
            "*", f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}"
        )
        return replicated_df.repartition(num_partitions, *group_keys).groupBy(
            *group_keys
        )

    cogrouped = replicate_and_group(index, "block", num_blocks).cogroup(
        replicate_and_group(queries_df, "shard", num_shards)
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    ranked_df = cogrouped.applyInArrow(search_shard, _MATCH_SCHEMA).selectExpr(
        "query_id", rank_expr, "vec_id", "score"
    )
    return ranked_df.filter(f"rank <= {count}")


def _partition_vectors(
    embeddings: DataFrame, group_col: str, group_components: int
) -> tuple[DataFrame, int]:
    """Hash distinct valid rows into groups of about `group_components` vector components.

    Return the rows, with their group in `group_col`, and the number of groups.
    """
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = (
        embeddings.selectExpr(
            "bigint(vec_id) AS id", "cast(embedding AS array<double>) AS vector"
        )
        .filter(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)")
        .selectExpr("*", "size(vector) AS width")
    )
    num_groups = math.ceil(
        (valid_df.agg(F.sum("width")).first()[0] or 1) / group_components
    )
    deduped_df = valid_df.groupBy(*valid_df.columns).agg(
        *alias_expressions(times="count(*)")
    )
    return (
        deduped_df.selectExpr(
            "*", f"int(pmod(xxhash64(id, vector), {num_groups})) AS {group_col}"
        ),
        num_groups,
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)

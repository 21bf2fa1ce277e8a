"""Test that nearest-neighbour search is exact without relaxation and has high recall with it."""

import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm import queries
from reelmill.llm.neighbours import build_index, nearest_neighbours
from reelmill.llm.vantage_tree import build_tree, search_tree
from tests.llm.support import stored, with_clashing_columns
from tests.support import assert_rows

EMBEDDING_SCHEMA = pa.schema({"vec_id": "int64", "embedding": pa.list_(pa.float64())})


def make_embeddings_df(spark, rows):
    records = [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, EMBEDDING_SCHEMA))


def inner_product(left, right):
    return float(np.cumsum(np.multiply(left, right))[-1])


def brute_force(rows, query_rows, k):
    for query_id, query, *_ in query_rows:
        candidates = [
            (inner_product(query, row[1]), row[0]) for row in rows if row[0] != query_id
        ]
        top_k = sorted(candidates, key=lambda candidate: (-candidate[0], candidate[1]))[
            :k
        ]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def test_recall_on_sample_embeddings(spark, site_dir):
    rows = stored(site_dir, "embeddings")
    expected = {
        (q, v, s)
        for q, _, v, s in brute_force(rows, [r for r in rows if r[0] % 20 == 0], 20)
    }
    actual = {
        (q, v, s)
        for q, _, v, s in queries.nearest_embeddings(spark, site_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_unrelaxed_search_is_exact_across_shards_with_ties_and_unequal_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 4)) * rng.uniform(0.1, 3, (600, 1))
    vectors[::3] = vectors[0] * 2
    rows = list(enumerate(vectors.tolist()))
    index = build_index(
        make_embeddings_df(spark, rows), shard_components=500, leaf_size=4
    )
    result = nearest_neighbours(
        index, make_embeddings_df(spark, rows[::10]), 7, 1, block_components=90
    )
    assert_rows(result, brute_force(rows, rows[::10], 7))


def test_relaxation_trades_recall_for_fewer_comparisons():
    vectors = np.random.default_rng(2).normal(size=(6000, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    tree = build_tree(ids, vectors, leaf_size=16)
    exact, relaxed, very_relaxed = (
        search_tree(tree, ids[:100], vectors[:100], 10, f) for f in (1, 2, 20)
    )
    ground_truth = np.argsort(-vectors[:100] @ vectors.T)[:, 1:11]

    def recall(result):
        return np.mean(
            [
                vec_id in ground_truth[query]
                for query, vec_id in zip(result.queries, result.ids)
            ]
        )

    assert 1 == recall(exact) >= recall(relaxed) >= 0.9 > recall(very_relaxed)
    assert (
        100 * len(ids)
        > exact.compared
        > 2 * relaxed.compared
        > 2 * very_relaxed.compared
    )


def test_duplicate_rows_are_indexed_and_queried_once(spark):
    distinct_rows = list(
        enumerate(np.random.default_rng(3).normal(size=(200, 4)).tolist())
    )
    rows = distinct_rows + distinct_rows[:1] * 99 + distinct_rows[1:2] * 2
    index = build_index(
        make_embeddings_df(spark, rows), shard_components=200, leaf_size=4
    )
    assert index.count() == len(distinct_rows)
    result = nearest_neighbours(
        index, make_embeddings_df(spark, rows), 30, relaxation=1
    )
    assert_rows(result, brute_force(rows, distinct_rows, 30))


def test_edge_case_rows(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (2, [2.0, 1.0]), (3, [-1.0, 5.0])]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [np.nan, 1.0], [np.inf, 1.0]]
    rows = [
        *valid_rows,
        (None, [9.0, 9.0]),
        (4, [9.0, 9.0, 9.0]),
        *enumerate(invalid_vectors, 5),
    ]
    embeddings_df = with_clashing_columns(make_embeddings_df(spark, rows))
    result = nearest_neighbours(
        build_index(embeddings_df), embeddings_df.filter("vec_id IS DISTINCT FROM 2")
    )
    assert_rows(result, brute_force(valid_rows, valid_rows[::3], 20))


def test_empty_index_and_invalid_relaxation(spark):
    empty_df = make_embeddings_df(spark, [])
    assert nearest_neighbours(
        build_index(empty_df), make_embeddings_df(spark, [(1, [1.0])])
    ).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        nearest_neighbours(build_index(empty_df), empty_df, relaxation=0.5)

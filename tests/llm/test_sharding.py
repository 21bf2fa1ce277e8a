"""Test that shards are balanced, clustered by their dimensions and numbered contiguously."""

import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from reelmill.llm import queries
from reelmill.llm.sharding import categorical_dimension, shard_documents, write_shards
from tests.llm.support import (
    assert_other_columns_kept,
    documents,
    physical_plan,
    generate_text,
    uses_python_udf,
    stored,
)
from tests.support import collect_row_multiset


def group_by_shard(df):
    shards = defaultdict(list)
    for row in df.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(r.slot for r in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def assert_shards_balanced(shards, num_shards):
    assert sorted(shards) == list(range(num_shards))
    shard_sizes = [sum(row.size for row in rows) for rows in shards.values()]
    max_row_size = max(row.size for rows in shards.values() for row in rows)
    mean_size = sum(shard_sizes) / num_shards
    assert max(abs(size - mean_size) for size in shard_sizes) <= max(
        max_row_size, 0.002 * mean_size
    )


def test_shards_sample_corpus(spark, site_dir):
    result = queries.document_shards(spark, site_dir)
    shards = group_by_shard(result)
    assert_shards_balanced(shards, 40)
    texts = [(row[0], row[1].encode()) for row in stored(site_dir, "documents")]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "bytes") for doc_id, data in texts
    ]
    assert sorted(row[:4] for rows in shards.values() for row in rows) == sorted(
        expected
    )
    assert not uses_python_udf(result)


def test_grid_is_split_into_quadrants_of_target_size(spark):
    docs = documents(spark, [(n, f"{n:04}") for n in range(400)])
    shards = group_by_shard(
        shard_documents(docs, ["doc_id % 20", "doc_id div 20"], target_bytes=2000)
    )
    quadrants = [
        {(r.doc_id % 20 // 10, r.doc_id // 200) for r in shards[n]} for n in range(4)
    ]
    assert quadrants == [{(0, 0)}, {(0, 1)}, {(1, 0)}, {(1, 1)}]


@pytest.mark.parametrize("rows, shards", [(100, 2), (300, 3)])
def test_shard_count_scales_with_corpus_size_above_min_shards(spark, rows, shards):
    docs = documents(spark, [(n, f"{n:04}") for n in range(rows)])
    assert_shards_balanced(
        group_by_shard(shard_documents(docs, target_bytes=2000, min_shards=2)), shards
    )


def test_deep_tree_is_balanced_and_split_points_are_constant_folded(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "lpad(id, 4, '0') AS text")
    result = shard_documents(docs, ["doc_id % 77", "doc_id div 77"], shards=1500)
    assert_shards_balanced(group_by_shard(result), 1500)
    assert "split(" not in physical_plan(result)


def test_only_large_duplicate_groups_span_shards(spark):
    rows = [(n, generate_text("copy", 10)) for n in range(500)]
    rows += [(n, generate_text(n // 2, 10)) for n in range(500, 1000)] + [
        (1000, generate_text("long", 40))
    ]
    docs = documents(spark, rows)
    result = shard_documents(docs, shards=7)
    assert_shards_balanced(group_by_shard(result), 7)
    shards_per_text = result.select("text", "shard").distinct().groupBy("text").count()
    assert [row.text for row in shards_per_text.filter("count > 1").collect()] == [
        generate_text("copy", 10)
    ]
    assert collect_row_multiset(result) == collect_row_multiset(
        shard_documents(docs.repartition(5), shards=7)
    )


def test_edge_case_rows_and_dimensions(odd_docs, tmp_path):
    dimensions = [
        categorical_dimension("source"),
        "NULL",
        "if(doc_id = 1, double('nan'), doc_id)",
        "7",
    ]
    result = shard_documents(odd_docs, dimensions, shards=3)
    shards = group_by_shard(result)
    assert (
        sorted(shards) == [0, 1, 2]
        and sum(map(len, shards.values())) == odd_docs.count()
    )
    assert_other_columns_kept(result, replaced=["size"])

    write_shards(result, str(tmp_path / "shards"))
    for shard, rows in shards.items():
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        assert pq.read_table(file)["slot"].to_pylist() == list(range(len(rows)))


def test_fewer_rows_than_shards(spark, no_docs):
    assert shard_documents(no_docs).isEmpty()
    shards = group_by_shard(
        shard_documents(documents(spark, [(1, "a"), (2, None)]), shards=4)
    )
    assert len(shards) == 2 and set(shards) <= {0, 1, 2, 3}

"""Test SimHash groups against the connected components of an all-pairs fingerprint comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from reelmill.llm import queries, simhash
from reelmill.storage.scratch import Scratch
from tests.llm.support import (
    assert_other_columns_kept,
    documents,
    edge_case_rows,
    generate_text,
    stored,
)
from tests.support import assert_rows


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


def brute_force(rows):
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    component_by_fp = components(
        distinct_fingerprints, near_duplicate_pairs(distinct_fingerprints)
    )
    for doc_id, fp in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in component_by_fp[fp] and other_id is not None
        ]
        yield doc_id, fp, min(ids, default=None)


def assert_matches_brute_force(result, rows):
    expected = [
        (doc_id, f"{fp:X}", component_id)
        for doc_id, fp, component_id in brute_force(rows)
    ]
    assert_rows(
        result.selectExpr("doc_id", "hex(fingerprint)", "component_id"), expected
    )


def test_matches_brute_force_on_sample_corpus(spark, site_dir):
    expected = brute_force(stored(site_dir, "documents"))
    expected_hex = [
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    ]
    assert_rows(queries.simhash_groups(spark, site_dir), expected_hex)


def test_fingerprints_of_short_and_long_texts():
    for text in ["", "One", "É\xa0a\x1cB  c", "a b c d", "x\x0by\x0cz " * 30_000]:
        assert simhash.compute_fingerprint(
            text.encode(), 3
        ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("fingerprints", [1, 10**6, 10**8, 10**11])
def test_any_three_bit_flips_leave_one_block_unchanged(fingerprints):
    masks = simhash.build_block_masks(fingerprints, 3)
    rng = random.Random(1)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_small_chunks_preserve_connectivity_of_dense_cluster(spark, everything_hot):
    rng, fingerprints = random.Random(2), {-1, 5}
    while len(fingerprints) < 500:
        flipped_bits = sum(1 << bit for bit in rng.sample(range(30), rng.randint(1, 4)))
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flipped_bits)
    df = spark.createDataFrame(pa.table({"fingerprint": sorted(fingerprints)}))
    edges = simhash.link_similar_fingerprints(
        Scratch(spark, "test").save(df), 3, chunk_size=8
    ).collect()
    assert components(fingerprints, edges) == components(
        fingerprints, near_duplicate_pairs(fingerprints)
    )


def test_many_exact_and_near_duplicates(spark, everything_hot):
    text = generate_text("original", 400)
    rows = [
        (n, [text, f"{text} {generate_text(n, 3)}", generate_text(n)][n % 3])
        for n in range(300)
    ]
    assert_matches_brute_force(
        simhash.near_duplicate_groups(documents(spark, rows)), rows
    )


def test_edge_case_rows(odd_docs):
    assert_matches_brute_force(
        simhash.near_duplicate_groups(odd_docs), edge_case_rows()
    )
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert_rows(
        deduplicated_df.select("doc_id"), [(1,), (1,), (2,), (None,), (-7,), (2**62,)]
    )
    assert_other_columns_kept(deduplicated_df)


def test_empty_corpus(no_docs):
    assert simhash.near_duplicate_groups(no_docs).isEmpty()

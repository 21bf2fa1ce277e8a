"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

When fingerprints are split into bit blocks, two that differ in at most k bits match in all but at
most k blocks (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Each such
combination of blocks is a blocking key for candidate pairs, which are then verified. Exact
duplicates share a fingerprint and are searched only once.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr

from reelmill.llm.corpus import DOC_KEY, pack_rows, unpack_rows, join_doc_results
from reelmill.operators.graph import connected_components
from reelmill.operators.joins import lookup_join
from reelmill.operators.pairs import build_chunk_pairs
from reelmill.operators.skew import find_keys_above_task_share, with_group_totals
from reelmill.storage.scratch import MaterializedTable, Scratch

FINGERPRINT_BITS = 64
CHUNK_SIZE = 512

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
# More blocks give longer keys and fewer collisions, but each block combination adds a row.
_MAX_KEYS_PER_FINGERPRINT = 64


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Add each document's `fingerprint` and `component_id`.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest `doc_id` in the connected component. Null or blank text has
    fingerprint 0 and is linked like any other. Links depend only on text, so rows with a null id
    are grouped too. `component_id` is null only if every member's id is null.
    """
    groups = _compute_duplicate_groups(docs, shingle_words, max_distance)
    return join_doc_results(
        docs, groups, fingerprint="fingerprint", component_id="leader.id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group, choosing one with the smallest id."""
    canonical_docs = (
        _compute_duplicate_groups(docs, shingle_words, max_distance)
        .filter("doc = leader")
        .select("doc")
    )
    return unpack_rows(
        pack_rows(docs).dropDuplicates(["doc"]).join(canonical_docs, "doc")
    )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Text shorter than a shingle is treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while hashes := [
        xxhash.xxh64_digest(shingle, _HASH_SEED)
        for shingle in islice(shingles, _SHINGLE_BATCH_SIZE)
    ]:
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def link_similar_fingerprints(
    fingerprints: MaterializedTable, max_distance: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance`.

    `fingerprints` must be distinct. Hot keys are split into chunks that are compared pairwise
    across tasks, and each comparison returns a spanning forest rather than every matching pair.
    """
    masks = ", ".join(
        f"{_to_signed(mask)}L"
        for mask in build_block_masks(fingerprints.count, max_distance)
    )
    keyed_df = fingerprints.rows.selectExpr(
        "fingerprint", f"explode(array({masks})) AS mask"
    )
    keyed_df = keyed_df.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS key"
    )
    hot_keys = find_keys_above_task_share(keyed_df, ["key"], fingerprints.count)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [np.empty((2, 0), np.int64)]
            for left, right in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch)
            ):
                distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                left_indices, right_indices = np.nonzero(
                    (distances <= max_distance) & (distances > 0)
                )
                if len(left_indices):
                    forests.append(
                        _spanning_forest(
                            np.stack([left[left_indices], right[right_indices]])
                        )
                    )
            yield pa.record_batch(
                list(_spanning_forest(np.hstack(forests))), names=["a", "b"]
            )

    chunk_pairs = build_chunk_pairs(
        keyed_df, "key", "fingerprint", hot_keys, chunk_size
    )
    return chunk_pairs.select("ours", "theirs").mapInArrow(
        verify_candidates, "a bigint, b bigint"
    )


def build_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that fingerprints within `max_distance` match under at least one.

    Uses just enough blocks for the key space to exceed the number of fingerprints, so that random
    collisions do not grow quadratically.
    """
    num_blocks = max_distance + 1
    while (
        2 ** (FINGERPRINT_BITS * (num_blocks - max_distance) / num_blocks)
        < 8 * num_fingerprints
        and math.comb(num_blocks + 1, max_distance) <= _MAX_KEYS_PER_FINGERPRINT
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        sum(combination)
        for combination in combinations(block_masks, num_blocks - max_distance)
    ]


def _compute_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return one row per `doc` with its `fingerprint` and its group's canonical doc as `leader`."""

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [
            compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    scratch = Scratch(docs.sparkSession, "simhash")
    fingerprinted_df = docs.select(expr(DOC_KEY), fingerprint_udf(expr("binary(text)")))
    doc_fingerprints = scratch.save(
        fingerprinted_df.toDF("doc", "fingerprint").distinct()
    )
    distinct_fingerprints = scratch.save(
        doc_fingerprints.rows.select("fingerprint").distinct()
    )
    roots = connected_components(
        link_similar_fingerprints(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")

    hot_keys = find_keys_above_task_share(
        doc_fingerprints.rows, ["fingerprint"], doc_fingerprints.count
    )
    with_root = lookup_join(
        doc_fingerprints.rows, roots, ["fingerprint"], "left", hot_keys
    )
    members = scratch.save(
        with_root.withColumn("root", coalesce("root", "fingerprint"))
    )
    scratch.release(doc_fingerprints)
    scratch.release(distinct_fingerprints)

    hot_keys = find_keys_above_task_share(members.rows, ["root"], members.count)
    with_canonical = with_group_totals(
        members.rows, ["root"], hot_keys, first="min(struct(doc.id IS NULL, doc))"
    )
    return with_canonical.selectExpr("doc", "fingerprint", "first.doc AS leader")


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to edges from each non-root vertex to its component's minimum."""
    vertices, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(vertices))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(vertices))
    return np.stack([vertices[is_non_root], vertices[roots[is_non_root]]])


def _to_signed(bits: int) -> int:
    return bits - 2**FINGERPRINT_BITS if bits >= 2 ** (FINGERPRINT_BITS - 1) else bits

"""Rank the suffixes of many byte strings by distributed prefix doubling.

Two positions have the same rank if their suffixes share the first `depth` bytes. Sorting the
pairs of ranks at `p` and `p + offset` gives the ranks for `depth + offset` (Manber and Myers,
1993). A suffix whose rank has become unique is discarded (Dementiev et al., "Better External
Memory Suffix Array Construction", 2008), and doubling stops at the requested length.

Only prefix equality matters here, not lexicographic order. Pairs are therefore sorted by hash
first, which keeps Spark's ranges balanced regardless of the text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmill.llm.arrays import (
    mark_run_starts,
    from_binary,
    lengths_to_offsets,
    to_binary,
)
from reelmill.llm.key_exchange import KeyRequest, compute_block_count, exchange_keys
from reelmill.storage.scratch import Scratch

# A prefix of this many bytes fits in a 64-bit integer, which serves as its initial rank.
INITIAL_DEPTH = 8
# Approximate upper bound on one step's disk usage per position: pairs, responses and ranks.
DISK_BYTES_PER_POSITION = 32

_UNIQUE = 0
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def find_repeated_spans(
    chunks: DataFrame, total_bytes: int, length: int, scratch: Scratch
) -> DataFrame:
    """Find the spans of `length`-byte substrings that also occur in a chunk with a smaller `id`.

    Each chunk holds at least `length` bytes of `data`, at offset `start` in the document identified
    by `id` and `digest`. `total_bytes` is the combined size of all chunks. The returned spans have
    columns `id`, `digest`, `start` and `end`, and may overlap.
    """
    num_blocks = compute_block_count(chunks, total_bytes)
    rank_type = np.dtype(
        np.uint32 if (total_bytes + 1) * num_blocks < 2**32 else np.uint64
    )
    depth, current = INITIAL_DEPTH, None
    while depth < length:
        offset = min(depth, length - depth)
        step_cls = _RerankStep if depth + offset < length else _FinalStep
        step = step_cls(depth, offset, rank_type, num_blocks)
        previous = current
        current = scratch.save(exchange_keys(chunks, "id, start", num_blocks, step))
        if previous:
            scratch.release(previous)
        chunks, depth = current.rows, depth + offset
    return chunks


def pack_prefixes(data: bytes) -> np.ndarray:
    """Return each sliding window of `INITIAL_DEPTH` bytes as an unsigned integer."""
    return np.ndarray(len(data) - INITIAL_DEPTH + 1, "<u8", data, strides=(1,))


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned integers."""
    product = values * _GOLDEN_RATIO
    product ^= product >> 32
    return product


class SortedPairs(NamedTuple):
    """The sort `order` of pairs, with the `starts` and `hashes` of each group of equal pairs."""

    order: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.order))

    def smallest(self, values: np.ndarray) -> np.ndarray:
        """Reduce one value per input pair to the minimum for each group of equal pairs."""
        return np.minimum.reduceat(values[self.order], self.starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per group to one value per input pair, in the original order."""
        unsorted = np.empty(len(self.order), values.dtype)
        unsorted[self.order] = np.repeat(values, self.counts)
        return unsorted


def sort_pairs(first: np.ndarray, second: np.ndarray | int = 0) -> SortedPairs:
    """Sort pairs of unsigned integers, or single values, so that equal ones are adjacent."""
    hashes = (hash_integers(first) + second) * _GOLDEN_RATIO
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    is_group_start = mark_run_starts(sorted_hashes)
    # The hash and `first` determine `second`, so comparing `first` is enough to detect a collision.
    duplicate_indices = np.flatnonzero(~is_group_start)
    if (first[order[duplicate_indices]] != first[order[duplicate_indices - 1]]).any():
        order = np.lexsort((first, hashes))
        is_group_start |= mark_run_starts(first[order])
    starts = np.flatnonzero(is_group_start)
    return SortedPairs(order, starts, sorted_hashes[starts])


class _DoublingStep:
    """Base class that builds a step's rank pairs. Input `data` has a rank per `depth`-byte window."""

    remark: tuple[str, type]

    def __init__(self, depth: int, offset: int, rank_type: np.dtype, buckets: int):
        self.depth = depth
        self.offset = offset
        self.rank_type = rank_type
        self.buckets = buckets
        element_type = np.uint64 if depth == INITIAL_DEPTH else rank_type
        self.key_type = np.dtype(
            [("first", element_type), ("second", element_type), self.remark]
        )

    def distinct_pairs(self, block: pa.Table) -> tuple:
        """Return the distinct keys, sorted pairs, mask of active positions and chunk offsets."""
        if self.depth == INITIAL_DEPTH:
            data, input_offsets = from_binary(block["data"], np.uint8)
            ranks = pack_prefixes(data)
            tail_length = self.offset + INITIAL_DEPTH - 1
        else:
            ranks, input_offsets = from_binary(block["data"], self.rank_type)
            tail_length = self.offset
        has_pair = np.ones(input_offsets[-1], bool)
        has_pair[input_offsets[1:, None] - np.arange(1, tail_length + 1)] = False
        has_pair = has_pair[: len(ranks) - self.offset]
        first = ranks[: -self.offset][has_pair]
        second = ranks[self.offset :][has_pair]
        is_active = (self.depth == INITIAL_DEPTH) | (
            (first != _UNIQUE) & (second != _UNIQUE)
        )
        first = first[is_active]
        second = second[is_active]

        pairs = sort_pairs(first, second)
        keys = np.empty(len(pairs.starts), self.key_type)
        distinct_indices = pairs.order[pairs.starts]
        keys["first"], keys["second"] = (
            first[distinct_indices],
            second[distinct_indices],
        )
        return (
            keys,
            pairs,
            is_active,
            lengths_to_offsets(np.diff(input_offsets) - tail_length),
        )


class _RerankStep(_DoublingStep):
    """Replace each pair with a new rank."""

    remark = ("alone", np.bool_)
    schema = "id bigint, digest bigint, start bigint, data binary"

    @property
    def answer_type(self) -> np.dtype:
        return self.rank_type

    def ask(self, block: pa.Table) -> KeyRequest:
        keys, pairs, is_active, offsets = self.distinct_pairs(block)
        keys["alone"] = pairs.counts == 1

        def apply_ranks(new_ranks: np.ndarray) -> pa.Table:
            ranks = np.full(len(is_active), _UNIQUE, self.rank_type)
            ranks[is_active] = pairs.spread(new_ranks)
            chunks = block.select(["id", "digest", "start"])
            has_duplicates = np.maximum.reduceat(ranks, offsets[:-1]) != _UNIQUE
            return chunks.append_column("data", to_binary(ranks, offsets)).filter(
                has_duplicates
            )

        return KeyRequest(keys, pairs.hashes, apply_ranks)

    def answer(self, keys: np.ndarray, bucket: int) -> np.ndarray:
        pairs = sort_pairs(keys["first"], keys["second"])
        ranks = (
            np.arange(len(pairs.starts), dtype=self.rank_type) * self.buckets
            + bucket
            + 1
        )
        ranks[(pairs.counts == 1) & keys["alone"][pairs.order[pairs.starts]]] = _UNIQUE
        return pairs.spread(ranks)


class _FinalStep(_DoublingStep):
    """Find the smallest document id for each pair, which now identifies a full-length substring."""

    remark = ("id", np.int64)
    answer_type = np.dtype(np.int64)
    schema = "id bigint, digest bigint, start bigint, end bigint"

    def ask(self, block: pa.Table) -> KeyRequest:
        keys, pairs, is_active, offsets = self.distinct_pairs(block)
        doc_ids = np.repeat(block["id"].to_numpy(), np.diff(offsets))[is_active]
        keys["id"] = pairs.smallest(doc_ids)

        def build_spans(min_doc_ids: np.ndarray) -> pa.Table:
            is_duplicate = np.zeros(len(is_active), bool)
            is_duplicate[is_active] = pairs.spread(min_doc_ids) < doc_ids
            is_run_start = mark_run_starts(is_duplicate)
            is_run_start[offsets[:-1]] = True
            run_starts = np.flatnonzero(is_run_start)
            is_duplicate_run = is_duplicate[run_starts]
            positions = run_starts[is_duplicate_run]
            run_lengths = np.diff(run_starts, append=len(is_active))[is_duplicate_run]
            chunk_indices = np.searchsorted(offsets, positions, "right") - 1
            start = (
                block["start"].to_numpy()[chunk_indices]
                + positions
                - offsets[chunk_indices]
            )
            end = start + run_lengths - 1 + self.depth + self.offset
            doc_keys = block.select(["id", "digest"]).take(chunk_indices)
            return doc_keys.append_column("start", [start]).append_column("end", [end])

        return KeyRequest(keys, pairs.hashes, build_spans)

    def answer(self, keys: np.ndarray, bucket: int) -> np.ndarray:
        pairs = sort_pairs(keys["first"], keys["second"])
        return pairs.spread(pairs.smallest(keys["id"]))

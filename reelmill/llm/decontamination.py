"""Detect documents that contain benchmark passages, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma,
Tromp and Li, "PatternHunter", 2002). Documents and benchmark items are joined on their seeds, and
each hit is verified by comparing the surrounding words. The masks are validated to guarantee that
no overlap is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, make_valid_utf8

from reelmill.functions.sql import alias_expressions
from reelmill.llm.arrays import offsets_to_run_ids, extract_words, iter_batch_slices
from reelmill.llm.corpus import (
    let,
    pack_rows,
    select_texts,
    unpack_rows,
    join_doc_results,
)
from reelmill.operators.joins import size_aware_join, salted_join
from reelmill.operators.skew import find_keys_above_task_share
from reelmill.storage.scratch import MaterializedTable, Scratch

# Broadcast threshold for benchmark seeds, as an actual row count (about 250 bytes per row).
MAX_BROADCAST_SEEDS = 200_000

# A Bloom filter of benchmark seeds drops nearly all non-matching seeds before they become rows.
# It is capped at 32 MB; a larger benchmark only sends more false positives to the join.
_FILTER_BITS_PER_SEED = 64
_MAX_FILTER_BITS = 2**28
_FILTER_SHIFTS = (36, 18, 0)

# Padding sentinels for documents and benchmark items. They differ so that padding never matches.
_OUTSIDE_DOCUMENT, _OUTSIDE_ITEM = 0, 1
_TEXT_BATCH_BYTES = 2**22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEED_SCHEMA = (
    "id bigint, digest bigint, words bigint, seed bigint, context array<bigint>"
)


@dataclass(frozen=True)
class OverlapCriteria:
    """Texts overlap if `window` aligned words differ in at most `substitutions` positions."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self) -> None:
        if not all(
            mask[0] == mask[-1] == "1" and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError(
                "a mask must begin and end with 1, and fit into the window"
            )
        placements = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"no mask finds a window whose words {replaced} are replaced"
                )

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: OverlapCriteria = OverlapCriteria(),
    max_broadcast: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Flag documents as `contaminated` if they overlap an item in `benchmark` (`item_id`, `text`).

    Also adds `item_id`, the smallest matching id, and `matching_words`, the match count of the
    best window (0 if clean). Words are case-insensitive runs of letters and digits. Positions past
    the end of a text count as mismatches, but an item too short to meet the threshold is still
    detected if it appears in full and spans at least one mask.

    Null and empty texts never match. Each row is evaluated on its text alone, even if its id is
    duplicated or null.
    """
    return join_doc_results(
        docs,
        _find_overlaps(docs, benchmark, criteria, max_broadcast),
        contaminated="agreeing IS NOT NULL",
        item_id="item_id",
        matching_words="coalesce(agreeing, 0)",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: OverlapCriteria = OverlapCriteria()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag."""
    overlaps = _find_overlaps(docs, benchmark, criteria, MAX_BROADCAST_SEEDS).select(
        "doc"
    )
    return unpack_rows(size_aware_join(pack_rows(docs), overlaps, ["doc"], "left_anti"))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, criteria: OverlapCriteria, max_broadcast: int
) -> DataFrame:
    """Return each contaminated `doc`, its smallest `item_id` and best match count (`agreeing`)."""
    spark = docs.sparkSession
    scratch = Scratch(spark, "contamination")
    items = _sanitize_texts(benchmark.selectExpr("item_id AS doc_id", "text"))
    min_matches = f"least(words, {criteria.window - criteria.substitutions})"
    seeds = scratch.save(
        items.mapInArrow(
            lambda batches: _extract_seeds(batches, criteria, _OUTSIDE_ITEM),
            _SEED_SCHEMA,
        )
        .groupBy("seed", *alias_expressions(expected="context", needed=min_matches))
        .agg(*alias_expressions(item_id="min(id)"))
    )
    bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(seeds))

    def extract_candidate_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _extract_seeds(
            batches,
            criteria,
            _OUTSIDE_DOCUMENT,
            lambda s: _probe_bloom_filter(s, bloom_filter.value),
        )

    match_count = (
        f"size(filter(slice(same, start, {criteria.window}), is_same -> is_same))"
    )
    max_match_count = let(
        f"array_max(transform(sequence(1, {criteria.lead + 1}), start -> {match_count}))",
        same="zip_with(context, expected, (ours, theirs) -> ours = theirs)",
    )
    candidates = _sanitize_texts(docs).mapInArrow(extract_candidate_seeds, _SEED_SCHEMA)
    overlaps = (
        _join_benchmark_seeds(candidates, seeds, max_broadcast, scratch)
        .selectExpr("*", f"explode(array({max_match_count})) AS agreeing")
        .filter("agreeing >= needed")
        .groupBy(*alias_expressions(doc="struct(id, digest)"))
        .agg(*alias_expressions(item_id="min(item_id)", agreeing="max(agreeing)"))
    )
    return scratch.save(overlaps).rows


def _join_benchmark_seeds(
    candidates: DataFrame,
    seeds: MaterializedTable,
    max_broadcast: int,
    scratch: Scratch,
) -> DataFrame:
    """Join candidates to benchmark seeds, broadcasting if small and salting hot seeds otherwise."""
    if seeds.count <= max_broadcast:
        return candidates.join(broadcast(seeds.rows), "seed")
    materialized = scratch.save(candidates)
    hot_seeds = find_keys_above_task_share(
        materialized.rows, ["seed"], materialized.count
    )
    return salted_join(materialized.rows, seeds.rows, ["seed"], hot=hot_seeds)


def _sanitize_texts(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text", make_valid_utf8("text"))


def _extract_seeds(
    batches: Iterator[pa.RecordBatch],
    criteria: OverlapCriteria,
    pad_value: int,
    select_indices: Callable[[np.ndarray], np.ndarray] = lambda seeds: np.arange(
        len(seeds)
    ),
) -> Iterator[pa.RecordBatch]:
    """Yield the selected seeds of each text, with the word hashes of all surrounding windows."""
    context_offsets = np.arange(-criteria.lead, criteria.window)
    for texts in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"], _TEXT_BATCH_BYTES)
    ):
        vocabulary, codes, offsets = extract_words(texts["text"], digits=True)
        vocab_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        # Concatenate all texts into one array, with a window of padding before and after each.
        starts = offsets + criteria.window * np.arange(1, len(offsets) + 1)
        word_hashes = np.full(starts[-1], pad_value, np.uint64)
        word_hashes[
            np.arange(len(codes)) + criteria.window * (offsets_to_run_ids(offsets) + 1)
        ] = vocab_hashes[codes]

        for mask in criteria.masks:
            seeds = np.full(len(word_hashes) - criteria.window, int(mask, 2), np.uint64)
            for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
                seeds *= _HASH_MULTIPLIER
                seeds += word_hashes[offset : offset + len(seeds)]
            positions = select_indices(seeds)
            positions = positions[
                (word_hashes[positions] != pad_value)
                & (word_hashes[positions + len(mask) - 1] != pad_value)
            ]
            row_indices = np.searchsorted(starts, positions, "right") - 1
            contexts = (
                word_hashes[positions[:, None] + context_offsets].view(np.int64).ravel()
            )
            list_offsets = np.arange(len(positions) + 1, dtype=np.int32) * len(
                context_offsets
            )
            yield pa.record_batch(
                {
                    "id": texts["id"].take(row_indices),
                    "digest": texts["digest"].take(row_indices),
                    "words": np.diff(offsets)[row_indices],
                    "seed": seeds[positions].view(np.int64),
                    "context": pa.ListArray.from_arrays(list_offsets, contexts),
                }
            )


def _build_bloom_filter(seeds: MaterializedTable) -> np.ndarray:
    num_bits = min(_FILTER_BITS_PER_SEED << seeds.count.bit_length(), _MAX_FILTER_BITS)
    probes = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {num_bits - 1}"
        for shift in _FILTER_SHIFTS
    )
    nonzero_cells = (
        seeds.rows.selectExpr(f"explode(array({probes})) AS bit")
        .groupBy(*alias_expressions(cell="bit div 64"))
        .agg(*alias_expressions(bits="bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset


def _probe_bloom_filter(seeds: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    seeds, indices = seeds.view(np.int64), None
    for shift in _FILTER_SHIFTS:
        bit_indices = (seeds >> shift) & (64 * len(bitset) - 1)
        hits = np.flatnonzero((bitset[bit_indices >> 6] >> (bit_indices & 63)) & 1)
        seeds = seeds[hits]
        indices = hits if indices is None else indices[hits]
    return indices

"""Remove substrings that a document shares with earlier documents, using suffix ranking.

Ranking needs about 30 bytes of disk per position, so three lossless reduction steps run first.

1. Each substring of the full length has an anchor (minimizer): the minimum hash of its shorter
   substrings. Equal substrings have equal anchors, so a suffix whose anchor occurs once is unique.
2. The remaining text is split into pieces, and only the first of identical pieces is ranked.
3. Substrings with the same anchor get the same label. Labels are independent of each other and
   are ranked in as many batches as needed to stay within the scratch space budget.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmill.functions.sql import alias_expressions
from reelmill.llm.arrays import mark_run_starts, lengths_to_offsets, offsets_to_run_ids
from reelmill.llm.corpus import let, select_texts, join_doc_results
from reelmill.llm.key_exchange import KeyRequest, compute_block_count, exchange_keys
from reelmill.llm.prefix_doubling import (
    DISK_BYTES_PER_POSITION,
    INITIAL_DEPTH,
    pack_prefixes,
    find_repeated_spans,
    hash_integers,
    sort_pairs,
)
from reelmill.operators.skew import find_keys_above_task_share, with_group_totals
from reelmill.session import shuffles_released
from reelmill.storage.scratch import MaterializedTable, Scratch

# Long texts are split into overlapping segments, each covering this many start positions.
_SEGMENT_BYTES = 2**16
# Content-defined chunking: split at about one in this many anchors, so edited copies share pieces.
_ANCHORS_PER_PIECE = 16
_NUM_LABELS = 255
_MIN_BATCH_POSITIONS = 2**23
# Rows with the same id and text go to one task. Above this many bytes, deduplicate them first.
_MAX_REPEATED_BYTES = 2**20


def remove_repeats(
    docs: DataFrame, length: int = 50, wave_positions: int | None = None
) -> DataFrame:
    """Remove bytes covered by a `length`-byte substring that also occurs in a smaller `doc_id`.

    Adds `removed`, the maximal spans as `start` and exclusive `end` UTF-8 byte offsets, and `kept`,
    the remaining bytes. `kept` is binary because a span may end inside a character. Substrings are
    matched against the original input and never cross document boundaries.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. `wave_positions` is the number of positions
    ranked per batch and does not affect the result. The default keeps a batch's scratch space at
    about the size of the text.
    """
    if length <= INITIAL_DEPTH:
        raise ValueError(f"repeats must be longer than {INITIAL_DEPTH} bytes")
    texts, size = _select_eligible_texts(docs, length)
    wave_positions = wave_positions or max(
        size // DISK_BYTES_PER_POSITION, _MIN_BATCH_POSITIONS
    )

    spark = docs.sparkSession
    with shuffles_released(spark), Scratch(spark, "suffixes") as scratch:
        pieces = _find_candidate_pieces(texts, size, length, scratch).rows
        duplicates = pieces.filter("data IS NULL")
        originals = pieces.filter("data IS NOT NULL")
        span_dfs = [duplicates.select("id", "digest", "start", "end")]
        for labels, num_positions in _batch_labels(originals, wave_positions):
            batch_df = originals.filter(originals["label"].isin(labels)).drop(
                "label", "end"
            )
            span_dfs.append(
                find_repeated_spans(batch_df, num_positions, length, scratch)
            )
        merged_spans = (
            Scratch(spark, "repeats")
            .save(_merge_spans(reduce(DataFrame.union, span_dfs)))
            .rows
        )

    gap_expr = "string(substring(bytes, after + 1, coalesce(run.start, length(bytes)) - after))"
    gaps_expr = (
        f"zip_with(concat(array(0L), runs.end), runs, (after, run) -> {gap_expr})"
    )
    remaining_expr = let(f"array_join({gaps_expr}, '')", bytes="binary(row.text)")
    return join_doc_results(
        docs,
        merged_spans,
        removed="coalesce(runs, array())",
        kept=f"binary(if(runs IS NULL, coalesce(row.text, ''), {remaining_expr}))",
    )


def _select_eligible_texts(docs: DataFrame, length: int) -> tuple[DataFrame, int]:
    """Return the eligible texts and their total bytes, deduplicating rows if they would cause skew."""
    texts = select_texts(docs).filter(
        f"id IS NOT NULL AND octet_length(text) >= {length}"
    )
    row_counts = texts.groupBy(
        "id", "digest", *alias_expressions(size="bigint(octet_length(text))")
    ).count()
    total_bytes, distinct_bytes, max_duplicate_bytes = row_counts.selectExpr(
        "sum(size * count)", "sum(size)", "max(size * (count - 1))"
    ).first()
    if total_bytes and max_duplicate_bytes > _MAX_REPEATED_BYTES:
        return texts.distinct(), distinct_bytes
    return texts, total_bytes or 0


def _find_candidate_pieces(
    texts: DataFrame, size: int, length: int, scratch: Scratch
) -> MaterializedTable:
    """Find pieces that may contain a repeat. `data` is null if an earlier document has the piece."""
    starts_expr = f"sequence(0L, length(bytes) - {length}, {_SEGMENT_BYTES})"
    segment_expr = (
        f"struct(at, substring(bytes, at + 1, {_SEGMENT_BYTES + length - 1}))"
    )
    split_expr = let(
        f"transform({starts_expr}, at -> {segment_expr})", bytes="binary(text)"
    )
    segments = texts.selectExpr(
        "id", "digest", f"inline({split_expr}) AS (start, data)"
    )
    num_blocks = compute_block_count(texts, size)
    pieces = scratch.save(
        exchange_keys(
            segments, "id, digest, start", num_blocks, _AnchorExchange(length)
        )
    )

    hot_keys = find_keys_above_task_share(pieces.rows, ["data"], pieces.count)
    with_first_id = with_group_totals(
        pieces.rows, ["data"], hot_keys, first_id="min(id)"
    )
    end_expr = "start + length(data) AS end"
    data_expr = "if(id = first_id, data, NULL) AS data"
    candidates = scratch.save(
        with_first_id.selectExpr("id", "digest", "start", end_expr, "label", data_expr)
    )
    scratch.release(pieces)
    return candidates


def _batch_labels(pieces: DataFrame, max_positions: int) -> list[tuple[list[int], int]]:
    """Group labels into batches of up to roughly `max_positions`, as (labels, size) pairs."""
    label_sizes = (
        pieces.groupBy("label")
        .agg(*alias_expressions(size="sum(end - start)"))
        .collect()
    )
    batches = [
        [] for _ in range(-(-sum(size for _, size in label_sizes) // max_positions))
    ]
    for row in sorted(label_sizes, key=lambda row: (-row.size, row.label)):
        min(batches, key=lambda batch: sum(size for _, size in batch)).append(row)
    return [
        ([row.label for row in batch], sum(row.size for row in batch))
        for batch in batches
        if batch
    ]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into a sorted `runs` array for each `doc`."""
    window_prefix = "PARTITION BY id, digest ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        spans.selectExpr(
            "*", f"start > max(end) OVER ({window_prefix} 1 PRECEDING) AS after_gap"
        )
        .selectExpr(
            "*", f"count_if(after_gap) OVER ({window_prefix} CURRENT ROW) AS run"
        )
        .groupBy("id", "digest", "run")
        .agg(*alias_expressions(start="min(start)", end="max(end)"))
        .groupBy("id", "digest")
        .agg(*alias_expressions(runs="sort_array(collect_list(struct(start, end)))"))
        .selectExpr("struct(id, digest) AS doc", "runs")
    )


class _AnchorExchange:
    """Key exchange that filters segments down to the pieces whose anchors occur more than once.

    Each document proposes a label and each anchor takes the minimum, so a passage usually gets a
    single label throughout. Anchors that occur only once get label 0.
    """

    # Buckets compare only part of the hash. A collision adds work but does not change the result.
    key_type = np.dtype([("tag", np.uint32), ("label", np.uint8), ("alone", np.bool_)])
    answer_type = np.dtype(np.uint8)
    schema = "id bigint, digest bigint, start bigint, label int, data binary"

    def __init__(self, length: int):
        self.length = length
        self.hashed = max(INITIAL_DEPTH, length * 3 // 5)

    def ask(self, block: pa.Table) -> KeyRequest:
        segments = block["data"].to_pylist()
        segment_runs = [self._runs(segment) for segment in segments]
        anchors, starts, ends = map(np.concatenate, zip(*segment_runs))
        row_ids = offsets_to_run_ids(
            lengths_to_offsets([len(anchors) for anchors, _, _ in segment_runs])
        )
        proposed_labels = (block["digest"].to_numpy() % _NUM_LABELS + 1).astype(
            np.uint8
        )

        groups = sort_pairs(anchors)
        keys = np.empty(len(groups.starts), self.key_type)
        keys["tag"], keys["alone"] = groups.hashes.astype(np.uint32), groups.counts == 1
        keys["label"] = groups.smallest(proposed_labels[row_ids])

        def build_pieces(responses: np.ndarray) -> pa.Table:
            labels = groups.spread(responses)
            is_boundary = (
                mark_run_starts(row_ids)
                | mark_run_starts(labels)
                | (anchors % _ANCHORS_PER_PIECE == 0)
            )
            first_runs = np.flatnonzero(is_boundary & (labels > 0))
            last_runs = np.flatnonzero(np.append(is_boundary[1:], True) & (labels > 0))
            spans = zip(
                row_ids[first_runs].tolist(),
                starts[first_runs].tolist(),
                ends[last_runs].tolist(),
            )
            data = pa.array(
                [segments[i][start:end] for i, start, end in spans], pa.binary()
            )
            return (
                block.select(["id", "digest"])
                .take(row_ids[first_runs])
                .append_column(
                    "start",
                    [
                        block["start"].to_numpy()[row_ids[first_runs]]
                        + starts[first_runs]
                    ],
                )
                .append_column("label", [labels[first_runs].astype(np.int32)])
                .append_column("data", data)
            )

        return KeyRequest(keys, groups.hashes, build_pieces)

    def answer(self, keys: np.ndarray, bucket: int) -> np.ndarray:
        groups = sort_pairs(keys["tag"])
        labels = groups.smallest(keys["label"])
        labels[(groups.counts == 1) & keys["alone"][groups.order[groups.starts]]] = 0
        return groups.spread(labels)

    def _runs(self, segment: bytes) -> tuple[np.ndarray, ...]:
        """Return the anchor, start and end offset of each run of substrings sharing an anchor."""
        prefix_hashes = hash_integers(pack_prefixes(segment))
        hashes = prefix_hashes[self.hashed - INITIAL_DEPTH :]
        for offset in range(0, self.hashed - INITIAL_DEPTH, INITIAL_DEPTH):
            hashes = hashes * 31 + prefix_hashes[offset : offset + len(hashes)]
        window = 1
        target_window = self.length - self.hashed + 1
        while window < target_window:
            step = min(window, target_window - window)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            window = window + step
        starts = np.flatnonzero(mark_run_starts(hashes))
        return (
            hashes[starts],
            starts,
            np.append(starts[1:] + self.length - 1, len(segment)),
        )

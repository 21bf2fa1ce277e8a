"""Shuffle equal keys to the same bucket and return a response for each key to its source block.

This is a group-by followed by a join, for tables with a key at almost every byte. One Spark row
per key would be several times the size of the key, so all keys that a block of rows sends to a
bucket are packed into a single row. Responses come back in request order and need no join key.
Each block deduplicates its keys before sending them, which keeps hot keys from skewing their
bucket.
"""

import math
from collections.abc import Callable
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmill.llm.arrays import mark_run_starts, from_binary, to_binary
from reelmill.session import shuffle_partitions

# Blocks are sized so that a packed row holds this many keys, capped at what one task can sort.
_KEYS_PER_ROW = 2**12
_MAX_BLOCK_KEYS = 2**23

_MESSAGE_SCHEMA = "block bigint, bucket bigint, message binary"


class KeyRequest(NamedTuple):
    """A block's distinct keys, their sorted hashes, and a callback from responses to rows."""

    keys: np.ndarray
    hashes: np.ndarray
    conclude: Callable[[np.ndarray], pa.Table]


class Exchange(Protocol):
    """The request and response handlers of an exchange, their dtypes, and the output schema."""

    key_type: np.dtype
    answer_type: np.dtype
    schema: str

    def ask(self, block: pa.Table) -> KeyRequest:
        """Build the request for a block. Its keys must not depend on row order."""

    def answer(self, keys: np.ndarray, bucket: int) -> np.ndarray:
        """Return one response per key, given the keys that all blocks sent to a bucket."""


def compute_block_count(rows: DataFrame, max_keys: int) -> int:
    """Return the number of blocks (and buckets) to use for rows with up to `max_keys` keys."""
    keys_per_block = min(math.isqrt(max_keys * _KEYS_PER_ROW) + 1, _MAX_BLOCK_KEYS)
    min_blocks = min(
        shuffle_partitions(rows.sparkSession), max_keys // _KEYS_PER_ROW // 16
    )
    return max(max_keys // keys_per_block + 1, min_blocks)


def exchange_keys(
    rows: DataFrame, partition_by: str, blocks: int, exchange: Exchange
) -> DataFrame:
    """Hash-partition `rows` into blocks on `partition_by` and return the exchange's output rows."""

    def send_requests(block: pa.Table) -> pa.Table:
        request = exchange.ask(block)
        buckets = ((request.hashes >> 32) * blocks >> 32).view(np.int64)
        starts = np.flatnonzero(mark_run_starts(buckets))
        messages = to_binary(request.keys, np.append(starts, len(buckets)))
        block_ids = pa.repeat(block["block"][0], len(starts))
        return pa.table(
            {"block": block_ids, "bucket": buckets[starts], "message": messages}
        )

    def handle_requests(requests: pa.Table) -> pa.Table:
        keys, offsets = from_binary(requests["message"], exchange.key_type)
        answers = exchange.answer(keys, requests["bucket"][0].as_py())
        return requests.set_column(2, "message", to_binary(answers, offsets))

    def apply_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        answers, _ = from_binary(
            responses.sort_by("bucket")["message"], exchange.answer_type
        )
        # Recomputing the request is cheaper than storing each key's position in the block.
        return exchange.ask(block).conclude(answers)

    partitioned_df = rows.selectExpr(
        "*", f"pmod(xxhash64({partition_by}), {blocks}L) AS block"
    )
    by_block = partitioned_df.repartition("block").groupBy("block")
    requests_df = by_block.applyInArrow(send_requests, _MESSAGE_SCHEMA)
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        handle_requests, _MESSAGE_SCHEMA
    )
    return by_block.cogroup(responses_df.groupBy("block")).applyInArrow(
        apply_responses, exchange.schema
    )

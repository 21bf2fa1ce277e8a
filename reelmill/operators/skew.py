"""Detect hot keys, which have too many rows for one task, and process their rows separately.

The set of hot keys only affects how work is distributed; it never changes the results.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from reelmill.functions.sql import alias_expressions
from reelmill.session import largest_input_bytes, shuffle_partitions

# Session config key and default for the row count a key must exceed to be considered hot.
HOT_KEY_ROWS_SETTING = "spark.reelmill.hotKeyRows"
HOT_KEY_ROWS = 50_000

# Session config key and default for the target number of rows per aggregation or sort task.
TASK_ROWS_SETTING = "spark.reelmill.taskRows"
TASK_ROWS = 400_000

# The sample fraction is chosen so that a key at the threshold is sampled about this many times.
_SAMPLES_PER_HOT_KEY = 200
# Approximate cap on salt buckets per shuffle partition, across all hot keys.
# This also bounds the number of hot keys, since any further key is smaller than one bucket.
_SALT_BUCKETS_PER_TASK = 4
# Assumed maximum row size, used to estimate a minimum row count when sizing salt buckets.
_BYTES_PER_ROW = 1_000
# Maximum factor by which the task count is scaled up to use the session's shuffle partitions.
_MAX_TASK_SHARES = 16


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot value of `columns`, keyed by the value's hash.

    `row_count` is the estimated total across all keys, or 0 if the input is small or not counted.
    """

    columns: tuple[str, ...]
    parts_by_hash: Mapping[int, int]
    rows_per_part: int = HOT_KEY_ROWS
    row_count: int = 0

    def __bool__(self) -> bool:
        return bool(self.parts_by_hash)

    def renamed(self, *columns: str) -> "HotKeys":
        """Return a copy with different key column names."""
        return replace(self, columns=columns)

    def alone(self) -> "HotKeys":
        """Return a copy whose `row_count` estimates only the rows of the hot keys."""
        return replace(
            self, row_count=sum(self.parts_by_hash.values()) * self.rows_per_part
        )

    @property
    def is_hot(self) -> str:
        """SQL predicate that is true if a row's key is hot."""
        return self._is_in(self.parts_by_hash) if self else "false"

    @property
    def parts(self) -> str:
        """SQL expression for the number of salt buckets of a row's key, which is 1 unless hot."""
        # Spark scans a map linearly, but evaluates an IN list of literals as a hash set lookup.
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, num_buckets in self.parts_by_hash.items():
            hashes_by_bucket_count[num_buckets].append(key_hash)
        cases = [
            f"WHEN {self._is_in(hashes)} THEN {num_buckets}"
            for num_buckets, hashes in hashes_by_bucket_count.items()
        ]
        return (
            f"CASE WHEN NOT {self.is_hot} THEN 1 {' '.join(cases)} END" if self else "1"
        )

    def _is_in(self, hashes: Iterable[int]) -> str:
        return f"{_hash_sql(self.columns)} IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    row_count: int | None = None,
    weight: str = "1",
) -> HotKeys:
    """Detect hot keys by sampling, with one scan of the key columns and a minimal shuffle.

    The scan is skipped if `row_count` is given and too small for any key to be hot. If some rows
    cost more to process than others, `weight` is a SQL expression for how many rows each counts as.
    """
    threshold = _get_hot_key_threshold(rows)
    if row_count is not None and row_count <= threshold:
        return HotKeys(tuple(keys), {}, threshold, row_count)
    min_row_count = (
        largest_input_bytes(rows) // _BYTES_PER_ROW if row_count is None else row_count
    )
    hot = _find_keys_above(
        rows, keys, max(threshold, min_row_count // _max_salt_buckets(rows)), weight
    )
    return hot if row_count is None else replace(hot, row_count=row_count)


def find_keys_above_task_share(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> HotKeys:
    """Find the keys with more rows than the average shuffle partition.

    Use this for wide or expensive rows, where far fewer than `HOT_KEY_ROWS` can cause a straggler.
    """
    rows_per_partition = row_count // shuffle_partitions(rows.sparkSession)
    threshold = max(
        rows_per_partition, min(_SAMPLES_PER_HOT_KEY, _get_hot_key_threshold(rows))
    )
    hot = (
        _find_keys_above(rows, keys, threshold)
        if row_count > threshold
        else HotKeys(tuple(keys), {}, threshold)
    )
    return replace(hot, row_count=row_count)


def _find_keys_above(
    rows: DataFrame, keys: Sequence[str], threshold: int, weight: str = "1"
) -> HotKeys:
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    max_buckets = _max_salt_buckets(rows)
    sampled_df = rows.sample(fraction, seed=0).select(
        *alias_expressions(key=_hash_sql(keys), weight=weight)
    )
    # Hashes are never null, so the null key is the rollup's grand total, which no count exceeds.
    key_counts_df = sampled_df.rollup("key").agg(
        *alias_expressions(count="sum(weight)")
    )
    top_keys_df = key_counts_df.filter(f"count > {threshold * fraction}").orderBy(
        "count", ascending=False
    )
    estimated_sizes = {
        key: count / fraction for key, count in top_keys_df.take(max_buckets + 1)
    }
    row_count = round(estimated_sizes.pop(None, 0))
    threshold = max(threshold, int(sum(estimated_sizes.values()) / max_buckets))
    buckets_by_hash = {
        key: math.ceil(size / threshold)
        for key, size in estimated_sizes.items()
        if size > threshold
    }
    return HotKeys(tuple(keys), buckets_by_hash, threshold, row_count)


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))


def _max_salt_buckets(rows: DataFrame) -> int:
    return _SALT_BUCKETS_PER_TASK * shuffle_partitions(rows.sparkSession)


def required_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the minimum number of tasks that keeps each within the rows-per-task target."""
    return math.ceil(row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS))))


def spread(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the estimated `row_count`.

    Spark never exceeds the session's shuffle partition count, and coalesces partitions by their
    compressed size, which is a small fraction of the memory a few sorts and aggregations need.
    """
    min_tasks = required_task_count(rows.sparkSession, row_count)
    if min_tasks <= 1:
        return rows.repartition(*keys)
    available_partitions = min(
        shuffle_partitions(rows.sparkSession), _MAX_TASK_SHARES * min_tasks
    )
    return rows.repartition(max(min_tasks, available_partitions), *keys)


def apply_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, HotKeys], DataFrame],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply `transform(df, hot)` to non-hot and hot rows separately, and union the results.

    Non-hot rows are repartitioned by `keys`, with a partition count based on their row count, so
    all aggregations and windows that include the keys reuse that one shuffle. Hot rows keep their
    partitioning, and `transform` must not shuffle them by `keys` alone. Each call receives the hot
    keys of its subset (empty for non-hot rows) and can size its own shuffles by their `row_count`.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    no_hot_keys = replace(hot, parts_by_hash={})
    non_hot_df = transform(
        spread(rows.filter(f"NOT {hot.is_hot}"), keys, hot.row_count), no_hot_keys
    )
    return (
        non_hot_df.unionByName(transform(rows.filter(hot.is_hot), hot.alone()))
        if hot
        else non_hot_df
    )


def aggregate_subgroups(
    df: DataFrame, keys: Sequence[str], hot: HotKeys, *aggregates: Column
) -> DataFrame:
    """Aggregate `df` within an `apply_by_key` transform, where `keys` extends the outer keys.

    Hot keys can have nearly as many subgroups as rows, so their task count also scales with rows.
    A subgroup that is itself hot is still partially aggregated before the shuffle.
    """

    def aggregate(rows: DataFrame, _: HotKeys) -> DataFrame:
        return rows.groupBy(*keys).agg(*aggregates)

    if hot and required_task_count(df.sparkSession, hot.row_count) > 1:
        return apply_by_key(df, keys, aggregate)
    return aggregate(df, hot)


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], hot: HotKeys | None = None, **aggregates: str
) -> DataFrame:
    """Add group-level aggregates to each row, grouping by `keys`, which must not be null."""

    def add_totals(df: DataFrame, hot: HotKeys) -> DataFrame:
        if hot:
            # Safe to broadcast: one row per hot key, so at most a few per shuffle partition.
            return df.join(
                broadcast(df.groupBy(*keys).agg(*alias_expressions(**aggregates))),
                list(keys),
            )
        window = f"OVER (PARTITION BY {', '.join(keys)})"
        window_exprs = [
            f"{aggregate} {window} AS {name}" for name, aggregate in aggregates.items()
        ]
        return df.selectExpr("*", *window_exprs)

    return apply_by_key(rows, keys, add_totals, hot)


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"

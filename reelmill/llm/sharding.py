"""Partition a corpus into similarly sized shards of similar documents using a k-d tree.

Each node is split along its widest dimension at the byte-weighted median, or at the matching
quantile for an odd number of shards. Medians are found by iterative histogram refinement, for all
nodes of a level at once, so neither building nor applying the tree shuffles rows. All row-level
logic is expressed in SQL.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row

from reelmill.functions.sql import alias_expressions
from reelmill.llm.corpus import let, pack_rows, unpack_rows, with_shuffled_positions
from reelmill.session import shuffle_partitions
from reelmill.storage.scratch import Scratch

# Row size in bytes: the text, plus 16 for its id and length.
ROW_BYTES = "bigint(coalesce(octet_length(text), 0)) + 16"

# Dimensions that depend only on the text: length, line count, and bytes per character.
TEXT_FEATURES = (
    "log1p(octet_length(text))",
    r"log1p(octet_length(text) - octet_length(replace(text, '\n', '')))",
    "try_divide(octet_length(text), length(text))",
)

# Each dimension's sort key packs the scaled value, a text hash and an id hash into one integer,
# so a value or text shared by many rows can still be split.
_VALUE_BITS, _TEXT_BITS, _ID_BITS = 16, 24, 22
_TIEBREAKER_BITS = _TEXT_BITS + _ID_BITS
_TIEBREAKER = (
    f"shiftleft(pmod(xxhash64(text), {2**_TEXT_BITS}), {_ID_BITS})"
    f" + pmod(xxhash64(doc_id), {2**_ID_BITS})"
)

# Tolerance of the median search, as a fraction of a shard's bytes.
_PRECISION = 0.002
# Total bin budget for the histograms of a level, and the minimum bins per histogram.
_ALL_BINS, _MIN_BINS = 2**13, 16


def categorical_dimension(column: str) -> str:
    """Return a dimension expression for a categorical column, such as the source."""
    return f"double(xxhash64(`{column}`))"


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[str] = TEXT_FEATURES,
    target_bytes: int = 2**30,
    shards: int | None = None,
    min_shards: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size`, zero-based `shard`, and contiguous zero-based `slot` in that shard.

    `dimensions` are numeric expressions, each min-max scaled. Unless `shards` is given, the shard
    count is derived from `target_bytes` and is at least `min_shards`. Slots are assigned in a
    seeded random order.

    Rows with the same text and dimensions share a shard, unless their combined size exceeds the
    largest row and a median falls among them. Rows that also have the same id always share a shard.
    Null and non-finite values are treated as the minimum. With too few distinct rows, some shards
    stay empty.
    """
    spark = docs.sparkSession
    finite_exprs = [
        let("if(abs(x) < double('inf'), x, NULL)", x=f"double({d})") for d in dimensions
    ]
    point_exprs = [
        f"{ROW_BYTES} AS size",
        f"array({', '.join(finite_exprs)}) AS point",
        f"{_TIEBREAKER} AS tie",
    ]
    with Scratch(spark, "shards") as scratch:
        points = scratch.save(docs.selectExpr(*point_exprs))
        aggregates = _build_bounds_aggregates("point", len(dimensions)) | {
            "largest": "max(size)"
        }
        stats = points.rows.agg(*alias_expressions(**aggregates)).first()
        shards = shards or max(min_shards, math.ceil((stats.size or 0) / target_bytes))
        tree = _KDTree(stats.lows, stats.highs, shards)
        if points.count:
            tree.grow(points.rows, _PRECISION * stats.size / shards, stats.largest)

    assigned_df = tree.with_shards(pack_rows(docs, *point_exprs)).select(
        "row", "doc", "size", "shard"
    )
    num_blocks = math.ceil(4 * shuffle_partitions(spark) / shards)
    positioned_df = with_shuffled_positions(assigned_df, ["shard"], seed, num_blocks)
    return unpack_rows(positioned_df, size="size", shard="shard", slot="place")


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the result of `shard_documents` as one Parquet file per shard, in slot order."""
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(folder)


@dataclass
class _Node:
    """A range of shards. Rows whose key along `dimension` exceeds `cut` go to the right child."""

    first_shard: int
    shards: int
    dimension: int = 0
    cut: int = -1

    @property
    def halves(self) -> tuple["_Node", "_Node"]:
        """The left and right children. The left child of a single-shard node is empty."""
        left_shards = self.shards // 2
        return _Node(self.first_shard, left_shards), _Node(
            self.first_shard + left_shards, self.shards - left_shards
        )


@dataclass
class _MedianSearch:
    """Search state for a median in the key range `low` to `high`. From this range, the left child
    still needs `size` bytes, and between `fewest` and `most` rows to avoid empty shards.
    """

    low: int
    high: int
    size: float
    fewest: int
    most: int

    def shift(self, num_bins: int) -> int:
        """Return the right shift from key to bin. Id bits are used only once one text remains."""
        shift = ((self.high - self.low) // num_bins).bit_length()
        return shift if self._is_one_text else max(shift, _ID_BITS)

    def narrow(
        self, histogram: list[Row], tolerance: float, max_row_bytes: int
    ) -> int | None:
        """Narrow the range to the median's bin. Return the split key if converged, else None."""
        cumulative_bytes = list(accumulate(bin_row.size for bin_row in histogram))
        cumulative_rows = list(accumulate(bin_row.rows for bin_row in histogram))
        index = min(
            bisect_left(cumulative_bytes, self.size),
            bisect_left(cumulative_rows, self.most),
        )
        index = min(
            max(index, bisect_left(cumulative_rows, self.fewest)), len(histogram) - 1
        )
        median_bin = histogram[index]
        self.low, self.high = median_bin.low, median_bin.high
        self.size -= cumulative_bytes[index] - median_bin.size
        self.fewest -= cumulative_rows[index] - median_bin.rows
        self.most -= cumulative_rows[index] - median_bin.rows

        max_bin_bytes = (
            max(tolerance, max_row_bytes) if self._is_one_text else tolerance
        )
        if median_bin.size > max_bin_bytes and median_bin.low < median_bin.high:
            return None
        goes_left = self.fewest > 0 or (
            2 * self.size >= median_bin.size and median_bin.rows <= self.most
        )
        return median_bin.high if goes_left else median_bin.low - 1

    @property
    def _is_one_text(self) -> bool:
        return self.low >> _ID_BITS == self.high >> _ID_BITS


class _KDTree:
    """A k-d tree over rows with `size`, `point` and `tie` columns.

    The children of node n are nodes 2n and 2n + 1 of the next level. Descending a level is
    therefore plain arithmetic, which Spark's code generation can compile.
    """

    def __init__(
        self, lows: Sequence[float | None], highs: Sequence[float | None], shards: int
    ):
        self._leaves = [_Node(0, shards)]
        self._steps: list[str] = []
        self._keys = [
            self._key(i, *bounds) for i, bounds in enumerate(zip(lows, highs))
        ]

    def with_shards(self, df: DataFrame) -> DataFrame:
        """Add each row's `shard`."""
        shard_expr = _lookup_by_node(leaf.first_shard for leaf in self._leaves)
        return self._descended(df).selectExpr(
            *df.columns, f"int({shard_expr}) AS shard"
        )

    def grow(self, points: DataFrame, tolerance: float, max_row_bytes: int) -> None:
        """Split level by level until every leaf covers at most one shard."""
        while any(leaf.shards > 1 for leaf in self._leaves):
            routed_df = self._descended(points)
            searches = self._choose_dimensions(routed_df)
            while searches:
                for node_id, histogram in self._histograms(routed_df, searches).items():
                    if (
                        threshold := searches[node_id].narrow(
                            histogram, tolerance, max_row_bytes
                        )
                    ) is not None:
                        self._leaves[node_id].cut = threshold
                        del searches[node_id]
            goes_right_expr = f"{self._split_key} > {_lookup_by_node(leaf.cut for leaf in self._leaves)}"
            self._steps.append(f"2 * node + int({goes_right_expr})")
            self._leaves = [child for leaf in self._leaves for child in leaf.halves]

    def _descended(self, df: DataFrame) -> DataFrame:
        """Add each row's sort `keys`, and its leaf index as `node`."""
        routed_df = df.selectExpr(
            "*", f"array({', '.join(self._keys)}) AS keys", "0 AS node"
        )
        # The final explode stops the optimizer from inlining the steps into every downstream filter.
        for step in [*self._steps, "explode(array(node))"]:
            routed_df = routed_df.selectExpr(*df.columns, "keys", f"{step} AS node")
        return routed_df

    def _choose_dimensions(self, df: DataFrame) -> dict[int, _MedianSearch]:
        """Pick the widest dimension of each splittable leaf and initialize its median search."""
        node_stats = df.groupBy("node").agg(
            *alias_expressions(**_build_bounds_aggregates("keys", len(self._keys)))
        )
        searches = {}
        for stats in node_stats.collect():
            if (leaf := self._leaves[stats.node]).shards > 1:
                bounds = list(zip(stats.lows, stats.highs))
                widths = [
                    (high >> _TIEBREAKER_BITS) - (low >> _TIEBREAKER_BITS)
                    for low, high in bounds
                ]
                leaf.dimension, left_shards = (
                    widths.index(max(widths)),
                    leaf.shards // 2,
                )
                left_bytes = stats.size * left_shards / leaf.shards
                max_rows = stats.rows - (leaf.shards - left_shards)
                searches[stats.node] = _MedianSearch(
                    *bounds[leaf.dimension], left_bytes, left_shards, max_rows
                )
        return searches

    def _histograms(
        self, df: DataFrame, searches: dict[int, _MedianSearch]
    ) -> dict[int, list[Row]]:
        """Compute a histogram over each search's key range, with bins in ascending order."""
        num_bins = max(_ALL_BINS // len(searches), _MIN_BINS)
        empty_search = _MedianSearch(-1, -1, 0, 0, 0)
        node_searches = [
            searches.get(node_id, empty_search) for node_id in range(len(self._leaves))
        ]
        low = _lookup_by_node(s.low for s in node_searches)
        high = _lookup_by_node(s.high for s in node_searches)
        shift = _lookup_by_node(search.shift(num_bins) for search in node_searches)
        bins_df = (
            df.selectExpr("node", "size", f"{self._split_key} AS key")
            .filter(f"key BETWEEN {low} AND {high}")
            .groupBy("node", *alias_expressions(bin=f"shiftright(key, int({shift}))"))
            .agg(
                *alias_expressions(
                    low="min(key)", high="max(key)", size="sum(size)", rows="count(*)"
                )
            )
        )
        histograms = defaultdict(list)
        for bin_row in sorted(bins_df.collect()):
            histograms[bin_row.node].append(bin_row)
        return histograms

    @property
    def _split_key(self) -> str:
        """SQL expression for a row's key along its leaf's split dimension."""
        return f"keys[{_lookup_by_node(leaf.dimension for leaf in self._leaves)}]"

    @staticmethod
    def _key(dimension: int, low: float | None, high: float | None) -> str:
        if low == high:
            return "tie"
        scaled_expr = f"(point[{dimension}] / 2 - {low / 2}D) / {high / 2 - low / 2}D"
        quantized_expr = f"coalesce(bigint({scaled_expr} * {2**_VALUE_BITS - 1}), 0)"
        return f"shiftleft({quantized_expr}, {_TIEBREAKER_BITS}) + tie"


def _build_bounds_aggregates(array_column: str, length: int) -> dict[str, str]:
    """Build aggregates for the row count, total bytes, and min and max of each array element."""
    lows, highs = (
        f"array({', '.join(f'{agg_func}({array_column}[{i}])' for i in range(length))})"
        for agg_func in ("min", "max")
    )
    return {"rows": "count(*)", "size": "sum(size)", "lows": lows, "highs": highs}


def _lookup_by_node(values: Iterable[int]) -> str:
    """Build a SQL expression that indexes per-node `values` by the row's `node`.

    The values are passed as one string that Spark constant-folds into an array, because parsing a
    literal for each of many thousands of nodes would take longer than the job itself.
    """
    return f"cast(split('{','.join(map(str, values))}', ',') AS array<bigint>)[node]"

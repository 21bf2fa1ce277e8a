"""Running aggregates per key that avoid sorting a hot key's entire history in one task.

A window partitioned only by key sends all rows of a hot key to one task. Instead, the history is
split into blocks. One window runs within each block, another runs over the key's block totals,
and the two results are combined. Running totals, lag and lead values and as-of lookups are all
expressed this way, usually inside a function passed to `skew.apply_by_key`.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from reelmill.functions.sql import alias_expressions
from reelmill.functions.time import DAY, floor_to
from reelmill.operators.skew import HotKeys, spread

Aggregate = Literal["sum", "max", "min"]

# SQL templates for combining two partial aggregates.
_COMBINE_SQL = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
    "min": "least({}, {})",
}


class RunningAggregate(NamedTuple):
    """An aggregate over the rows preceding or following the current row. An empty sum is 0."""

    aggregate: Aggregate
    value: str
    direction: Literal["ASC", "DESC"]
    inclusive: bool

    def over(self, keys: Sequence[str], order: str) -> str:
        """Return the aggregate as a SQL window expression.

        Aggregates over following rows reverse the sort order, because Spark evaluates
        UNBOUNDED FOLLOWING frames in quadratic time.
        """
        frame_type, frame_end = (
            ("RANGE", "CURRENT ROW") if self.inclusive else ("ROWS", "1 PRECEDING")
        )
        return f"""{self.aggregate}({self.value}) OVER (
            PARTITION BY {", ".join(keys)} ORDER BY {order} {self.direction}
            {frame_type} BETWEEN UNBOUNDED PRECEDING AND {frame_end})"""


def over_preceding(
    aggregate: Aggregate, value: str, *, inclusive: bool = False
) -> RunningAggregate:
    """Define an aggregate over preceding rows; `inclusive` adds the current row and its ties."""
    return RunningAggregate(aggregate, value, "ASC", inclusive)


def over_following(
    aggregate: Aggregate, value: str, *, inclusive: bool = False
) -> RunningAggregate:
    """Define an aggregate over following rows; `inclusive` adds the current row and its ties."""
    return RunningAggregate(aggregate, value, "DESC", inclusive)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    use_blocks: bool | HotKeys,
    block: str | None = None,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one running aggregate column per measure.

    `keys` and `order` must not be null, and must uniquely identify a row unless all measures are
    inclusive. By default `order` is in epoch seconds and a block is one day; a custom `block`
    expression must be non-decreasing in `order`. If `use_blocks` is a `HotKeys`, histories are
    split only when there are hot keys, and the number of tasks scales with the row count.
    """

    def add_measures(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        def combined_sql(name: str, measure: RunningAggregate) -> str:
            cross_block_value = f"_{name}" if use_blocks else "NULL"
            return _COMBINE_SQL[measure.aggregate].format(
                cross_block_value, measure.over(partition_keys, order)
            )

        columns = [
            f"{combined_sql(name, measure)} AS {name}"
            for name, measure in measures.items()
        ]
        return df.selectExpr(*rows.columns, *columns)

    if not use_blocks:
        return add_measures(rows, keys)

    block_keys = [*keys, "_block"]
    with_block = rows.selectExpr("*", f"{block or floor_to(order, DAY)} AS _block")
    total_exprs = {
        name: f"{measure.aggregate}({measure.value})"
        for name, measure in measures.items()
    }
    cross_block_exprs = [
        f"{measure._replace(value=name, inclusive=False).over(keys, '_block')} AS _{name}"
        for name, measure in measures.items()
    ]
    block_totals = with_block.groupBy(*block_keys).agg(
        *alias_expressions(**total_exprs)
    )
    cross_block_totals = block_totals.selectExpr(*block_keys, *cross_block_exprs)
    if isinstance(use_blocks, HotKeys):
        with_block = spread(with_block, block_keys, use_blocks.row_count)
    # Block totals are small, so a shuffle hash join adds no shuffle or sort beyond the window's.
    return add_measures(
        with_block.join(cross_block_totals.hint("shuffle_hash"), block_keys), block_keys
    )

"""Select the top rows per key. Other rows are dropped before the shuffle, so hot keys are cheap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelmill.functions.sql import aggregate_columns
from reelmill.operators.joins import lookup_join


def keep_latest_with_ties(
    df: DataFrame, keys: Sequence[str], time_expr: str
) -> DataFrame:
    """Return all rows with the latest `time_expr` for their key, including ties and duplicates.

    Keys and times must not be null. Joining on both key and time spreads a hot key's versions
    across partitions, and large groups of ties are not shuffled.
    """
    with_time = df.selectExpr("*", f"{time_expr} AS _time")
    latest_times = with_time.groupBy(*keys).agg(*aggregate_columns("max", "_time"))
    return lookup_join(
        with_time, latest_times, [*keys, "_time"], "left_semi"
    ).selectExpr(*df.columns)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: str, count: int
) -> DataFrame:
    """Return the first `count` rows of each group sorted by `order`, with a 1-based `rank`.

    Spark optimizes the row number filter into a per-group limit in each map task.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    rank_sql = f"row_number() OVER ({partition_clause} ORDER BY {order}) AS rank"
    value_columns = [name for name in df.columns if name not in keys]
    return df.selectExpr(*keys, rank_sql, *value_columns).filter(f"rank <= {count}")

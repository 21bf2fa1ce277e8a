"""Skew-resistant equi-joins of a large fact table with a lookup table.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which is not the case when one side is aggregated on the join key. These joins spread hot keys
across tasks for any query plan. Each is equivalent to `facts.join(lookup, keys, how)` for an
inner, left, left semi or left anti join. A lookup below Spark's auto-broadcast threshold is
broadcast without hot key detection.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reelmill.operators.skew import HotKeys, find_hot_keys, required_task_count
from reelmill.session import is_auto_broadcastable, shuffle_partitions

# Maximum row count for broadcasting a narrow table, equivalent to a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000

# The fact table's hot keys, or a DataFrame with the same hot keys that is cheaper to scan.
Skew = HotKeys | DataFrame | None


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Skew = None,
) -> DataFrame:
    """Join facts to a lookup with one row per key, using a broadcast join for hot keys.

    The facts should be cheap to read twice. Fact rows with hot keys are never shuffled; their
    lookup rows, at most a few per shuffle partition, are broadcast instead.
    """
    keys = list(keys)
    if is_auto_broadcastable(lookup):
        return facts.join(broadcast(lookup), keys, how)
    hot = _get_keys_to_salt(facts, lookup, keys, hot)
    if not hot:
        return facts.join(lookup, keys, how)
    hot_joined = facts.filter(hot.is_hot).join(
        broadcast(lookup.filter(hot.is_hot)), keys, how
    )
    return facts.filter(f"NOT {hot.is_hot}").join(lookup, keys, how).union(hot_joined)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Skew = None,
) -> DataFrame:
    """Join facts to any lookup, salting hot keys to spread them across tasks.

    The salt is a hash of the fact row, so it is deterministic across task retries, but only
    spreads rows that are distinct. Only the lookup rows of hot keys are replicated.
    """
    keys = list(keys)
    if is_auto_broadcastable(lookup):
        return facts.join(broadcast(lookup), keys, how)
    hot = _get_keys_to_salt(facts, lookup, keys, hot)
    if not hot:
        return _repartition_if_needed(facts, keys, hot).join(lookup, keys, how)
    salted_facts = facts.selectExpr(
        "*", f"int(pmod(xxhash64(*), {hot.parts})) AS _salt"
    )
    salted_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {hot.parts} - 1)) AS _salt"
    )
    join_keys = [*keys, "_salt"]
    return (
        _repartition_if_needed(salted_facts, join_keys, hot)
        .join(salted_lookup, join_keys, how)
        .drop("_salt")
    )


def size_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Join facts to a narrow, usually small lookup with one row per key, such as a batch's keys.

    Counts the lookup and broadcasts it if it is small enough, so the facts are not shuffled.
    """
    if is_auto_broadcastable(lookup) or lookup.count() <= max_broadcast:
        return facts.join(broadcast(lookup), list(keys), how)
    return lookup_join(facts, lookup, keys, how)


def _repartition_if_needed(
    facts: DataFrame, keys: list[str], hot: HotKeys
) -> DataFrame:
    """Repartition the facts if the session has too few shuffle partitions for them.

    Spark partitions the other side of the join to match.
    """
    spark = facts.sparkSession
    task_count = required_task_count(spark, hot.row_count)
    return (
        facts.repartition(task_count, *keys)
        if task_count > shuffle_partitions(spark)
        else facts
    )


def _get_keys_to_salt(
    facts: DataFrame, lookup: DataFrame, keys: list[str], hot: Skew
) -> HotKeys:
    if not isinstance(hot, HotKeys):
        hot = find_hot_keys(facts if hot is None else hot, keys)
    if hot and facts.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"{keys} must have the same types on both sides in order to hash alike"
        )
    return hot

"""Merge rows into one row per key, using a rule that can be stored with a table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from reelmill.functions.sql import alias_expressions
from reelmill.operators.joins import MAX_BROADCAST_KEYS


@dataclass(frozen=True)
class Merge:
    """A merge rule: one aggregate per non-key column, and a `keep` filter on the merged rows.

    Merging incrementally must give the same result as merging all rows at once. This also allows
    partial aggregation before the shuffle, so hot keys are cheap.
    """

    keys: Sequence[str]
    aggregates: Mapping[str, str]
    keep: str = "true"

    @classmethod
    def summing(cls, keys: Sequence[str], *count_columns: str) -> "Merge":
        """Create a rule that sums possibly negative counts and drops keys whose sums are all 0."""
        any_nonzero = " OR ".join(f"{name} <> 0" for name in count_columns)
        return cls(keys, {name: f"sum({name})" for name in count_columns}, any_nonzero)

    @classmethod
    def latest(
        cls, columns: Sequence[str], keys: Sequence[str], order: Sequence[str]
    ) -> "Merge":
        """Create a rule that keeps the row with the greatest `order` expressions for each key.

        Ties go to the greatest values in the remaining columns, compared left to right with nulls
        lowest. The merge is therefore idempotent and independent of input order.
        """
        value_columns = [name for name in columns if name not in keys]
        latest_row_sql = f"max(struct(struct({', '.join(order)}) AS _order, {', '.join(value_columns)}))"
        return cls(keys, {name: f"{latest_row_sql}.{name}" for name in value_columns})

    def __call__(self, rows: DataFrame) -> DataFrame:
        merged = rows.groupBy(*self.keys).agg(*alias_expressions(**self.aggregates))
        return merged.filter(self.keep).selectExpr(*rows.columns)

    def into(
        self,
        target: DataFrame,
        changes: DataFrame,
        max_broadcast: int = MAX_BROADCAST_KEYS,
    ) -> DataFrame:
        """Return the result of upserting `changes` into `target`, which must already be merged.

        Counts the changes. If there are few enough, their key hashes are broadcast and unaffected
        target rows pass through without a shuffle.
        """
        key_types_match = (
            changes.select(*self.keys).dtypes == target.select(*self.keys).dtypes
        )
        if not key_types_match or changes.count() > max_broadcast:
            return self(target.unionByName(changes))
        key_hash = f"xxhash64({', '.join(self.keys)})"
        changed_hashes = broadcast(changes.selectExpr(f"{key_hash} AS _touched"))
        hash_matches = expr(f"{key_hash} = _touched")
        rows_to_merge = target.join(
            changed_hashes, hash_matches, "left_semi"
        ).unionByName(changes)
        return target.join(changed_hashes, hash_matches, "left_anti").unionByName(
            self(rows_to_merge)
        )

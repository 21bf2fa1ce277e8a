"""Helpers for writing row-level logic as SQL expression strings.

Spark parses an expression string in one JVM call, whereas building it from Column operators takes
a dozen calls per operator. Streaming and iterative jobs would incur that overhead in every
micro-batch or iteration.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for `agg`, `groupBy` or `select`."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def aggregate_columns(agg_func: str, *columns: str) -> list[Column]:
    """Apply an aggregate function, such as `sum`, to each column, keeping the column's name."""
    return alias_expressions(
        **{column: f"{agg_func}(`{column}`)" for column in columns}
    )


def quoted(text: str) -> str:
    """Escape and quote the text as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def is_in(expression: str, values: Iterable[str]) -> str:
    """Build an `IN` predicate that tests the expression against the given strings."""
    return f"{expression} IN ({', '.join(map(quoted, values))})"


def join_matching_names(conditions: Mapping[str, str]) -> str:
    """Return the comma-separated names of the conditions that are true, in mapping order."""
    name_exprs = [
        f"if({condition}, {quoted(name)}, NULL)"
        for name, condition in conditions.items()
    ]
    return f"concat_ws(',', {', '.join(name_exprs)})"

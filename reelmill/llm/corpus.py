"""Shared helpers for corpus operators: keying documents and joining results back to them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reelmill.operators.running import over_preceding, with_running_aggregates

# The `doc` key that joins results to documents. It is never null and distinguishes different texts
# with the same or a null id. Duplicate rows count as one document. The cast matches the type the
# key has when read back from storage; without it, a join and a groupBy could not share a shuffle.
DOC_KEY = "cast(struct(doc_id, xxhash64(text)) AS struct<id: bigint, digest: bigint>)"

# Default definition of a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select the `id`, text hash (`digest`) and `text` of each row."""
    return docs.selectExpr("bigint(doc_id) AS id", "xxhash64(text) AS digest", "text")


def pack_rows(docs: DataFrame, *expressions: str) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions; add `doc` and `expressions`."""
    return docs.selectExpr("struct(*) AS row", f"{DOC_KEY} AS doc", *expressions)


def unpack_rows(rows: DataFrame, **result_exprs: str) -> DataFrame:
    """Flatten the `row` struct, adding or overwriting columns with `result_exprs`."""
    field_names = rows.schema["row"].dataType.names
    columns = {
        name.lower(): col("row").getField(name).alias(name) for name in field_names
    }
    columns |= {
        name: expr(expression).alias(name) for name, expression in result_exprs.items()
    }
    return rows.select(*columns.values())


def join_doc_results(
    docs: DataFrame, results: DataFrame, **result_exprs: str
) -> DataFrame:
    """Left join `results` (at most one row per `doc`) to `docs` and add the result columns."""
    return unpack_rows(pack_rows(docs).join(results, "doc", "left"), **result_exprs)


def with_shuffled_positions(
    rows: DataFrame, keys: Sequence[str], seed: int, num_blocks: int
) -> DataFrame:
    """Add a contiguous zero-based position (`place`) per key, ordered by a seeded hash of `doc`.

    Each key's rows are sorted in `num_blocks` separate ranges, which does not affect the result.
    """
    hashed = rows.selectExpr(
        "*", f"shiftrightunsigned(xxhash64({seed}L, doc), 2) AS draw"
    )
    block_expr = f"draw div {2**62 // num_blocks + 1}"
    ranked = with_running_aggregates(
        hashed, keys, "draw, doc", True, block_expr, place=over_preceding("sum", "1")
    )
    return ranked.drop("draw")


def let(body: str, **bindings: str) -> str:
    """Build a SQL let-expression that evaluates each binding once for use in `body`.

    Spark would otherwise re-evaluate a value for every array element in a higher-order function.
    A binding may reference earlier bindings.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body

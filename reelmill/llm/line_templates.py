"""Drop boilerplate lines, including those that vary by a name, date or number.

Lines are parsed like log messages, using a fixed-depth tree (He et al., "Drain", 2017): the first
level is the token count, and the following levels are the leading tokens. Within a leaf, tokens
that most lines share at the same position are constants and the rest are variables. This is
computed by aggregation rather than by comparing lines sequentially, so the result is independent
of row order and no task has to process an entire leaf.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelmill.functions.sql import alias_expressions
from reelmill.llm.corpus import DOC_KEY, WORD_PATTERN, let, join_doc_results
from reelmill.operators.joins import size_aware_join, lookup_join
from reelmill.operators.skew import find_keys_above_task_share
from reelmill.session import shuffles_released
from reelmill.storage.scratch import MaterializedTable, Scratch

WILDCARD = "<*>"

# If every token contains a digit, masking would make the line indistinguishable from unrelated ones.
_IS_LITERAL = "forall(tokens, token -> token RLIKE '[0-9]')"


@dataclass(frozen=True)
class TemplateRules:
    """Settings for generalising lines into templates and deciding which templates recur.

    Tokens containing a digit are masked up front. Each line keeps the tokens that are most frequent
    in its leaf: a `similarity` fraction of them, at least `min_tokens`, plus any ties.
    A line in which every token contains a digit gets its own leaf and keeps all its tokens.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_tokens: int = 4
    min_documents: int = 5


def find_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return the `doc`, zero-based `number` and `template` of each line whose template recurs.

    A template recurs if it appears in at least `min_documents` distinct texts, so duplicate
    documents count once. Lines are split on line feeds, and blank lines have no template. A line in
    which every token contains a digit is its own template, so it only matches identical tokens.
    """
    spark = docs.sparkSession
    is_frequent = f"texts >= {rules.min_documents}"
    count_texts = alias_expressions(texts="count(DISTINCT doc.digest)")
    shape_expr = (
        f"array_join(if({_IS_LITERAL}, tokens, {_mask_numeric_tokens('tokens')}), ' ')"
    )
    with shuffles_released(spark), Scratch(spark, "templates") as scratch:
        lines_df = _parse_lines(docs, rules)
        frequent_leaves = scratch.save(
            lines_df.groupBy("leaf")
            .agg(*count_texts)
            .filter(is_frequent)
            .select("leaf")
        )
        candidates = scratch.save(
            size_aware_join(
                lines_df, frequent_leaves.rows, ["leaf"], "left_semi"
            ).selectExpr("doc", "number", "leaf", f"{shape_expr} AS shape")
        )
        shape_counts = scratch.save(
            candidates.rows.groupBy("leaf", "shape").agg(*count_texts)
        )
        templates = scratch.save(_extract_templates(shape_counts, rules, scratch))

        keyed_df = candidates.rows.selectExpr(
            "doc", "number", "unhex(md5(shape)) AS shape_id"
        )
        hot_keys = find_keys_above_task_share(keyed_df, ["shape_id"], candidates.count)
        matched = scratch.save(
            lookup_join(keyed_df, templates.rows, ["shape_id"], hot=hot_keys)
        )
        recurring = scratch.save(
            matched.rows.groupBy("template").agg(*count_texts).filter(is_frequent)
        )
        hot_keys = find_keys_above_task_share(matched.rows, ["template"], matched.count)
        result_df = lookup_join(
            matched.rows, recurring.rows, ["template"], "left_semi", hot_keys
        )
        return (
            Scratch(spark, "lines")
            .save(result_df.select("doc", "number", "template"))
            .rows
        )


def drop_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Remove the lines found by `find_recurring_lines` from `text`; add `n_lines` and `n_dropped`.

    Other lines are unchanged. A null text stays null and has zero lines, and a text with all its
    lines removed becomes empty. Every row is returned, including those with duplicate or null ids.
    """
    dropped_df = (
        find_recurring_lines(docs, rules)
        .groupBy("doc")
        .agg(*alias_expressions(numbers="collect_set(number)"))
    )
    lines_expr = r"split(row.text, '\n')"
    remaining_lines = "transform(array_except(sequence(0, size(lines) - 1), numbers), at -> lines[at])"
    cleaned_text = let(rf"array_join({remaining_lines}, '\n')", lines=lines_expr)
    return join_doc_results(
        docs,
        dropped_df,
        text=f"if(numbers IS NULL, row.text, {cleaned_text})",
        n_lines=f"bigint(coalesce(array_size({lines_expr}), 0))",
        n_dropped="bigint(coalesce(array_size(numbers), 0))",
    )


def _parse_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each non-blank line's `doc`, `number`, `tokens` and `leaf` (its hashed tree path)."""
    tokenized = rf"transform(split(text, '\n'), line -> regexp_extract_all(line, {WORD_PATTERN}, 0))"
    masked_prefix = _mask_numeric_tokens(f"slice(tokens, 1, {rules.leading_tokens})")
    return (
        docs.selectExpr(f"{DOC_KEY} AS doc", "text")
        .selectExpr("doc", f"posexplode({tokenized}) AS (number, tokens)")
        .filter("size(tokens) > 0")
        .selectExpr(
            "*",
            f"xxhash64(size(tokens), if({_IS_LITERAL}, tokens, {masked_prefix})) AS leaf",
        )
    )


def _extract_templates(
    shape_counts: MaterializedTable, rules: TemplateRules, scratch: Scratch
) -> DataFrame:
    """Return the `template` of each `shape_id` whose constant tokens are frequent enough to recur."""
    tokens_df = (
        shape_counts.rows.selectExpr("unhex(md5(shape)) AS shape_id", "*")
        .selectExpr("*", "posexplode(split(shape, ' ')) AS (place, token)")
        .selectExpr(
            "shape_id",
            "texts",
            "place",
            "token",
            "xxhash64(leaf, place, token) AS cell",
        )
    )
    support_df = tokens_df.groupBy("cell").agg(*alias_expressions(support="sum(texts)"))
    frequent_df = scratch.save(
        support_df.filter(f"support >= {rules.min_documents}")
    ).rows
    hot_keys = find_keys_above_task_share(tokens_df, ["cell"], shape_counts.count)

    num_constants = f"greatest(ceil(size(line) * {rules.similarity}), least(size(line), {rules.min_tokens}))"
    template_expr = f"array_join(transform(line, t -> if(t.support >= cut, t.token, '{WILDCARD}')), ' ')"
    return (
        lookup_join(tokens_df, frequent_df, ["cell"], "left", hot_keys)
        .repartition("shape_id")
        .groupBy("shape_id")
        .agg(
            *alias_expressions(
                line="sort_array(collect_list(struct(place, token, support)))"
            )
        )
        .selectExpr(
            "*",
            f"explode(slice(sort_array(line.support, false), int({num_constants}), 1)) AS cut",
        )
        .filter("cut IS NOT NULL")
        .selectExpr("shape_id", f"{template_expr} AS template")
    )


def _mask_numeric_tokens(tokens_expr: str) -> str:
    return f"transform({tokens_expr}, token -> if(token RLIKE '[0-9]', '{WILDCARD}', token))"

"""Declarative row validation that reports every rule a row fails.

Rules map a name to a SQL condition. A condition that evaluates to null counts as failed, so each
row is either valid or rejected, and rules are independent of their order.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelmill.functions.sql import alias_expressions, join_matching_names, quoted
from reelmill.operators.ranking import top_n_per_group

Rules = Mapping[str, str]

FAILED_RULES = "failed_rules"
IS_VALID = f"{FAILED_RULES} = ''"


def valid_filter_sql(rules: Rules) -> str:
    """Build a SQL filter for valid rows, as a plain conjunction to allow predicate pushdown."""
    return "(" + " AND ".join(f"({rule})" for rule in rules.values()) + ")"


def failed_rules(rules: Rules) -> str:
    """Build SQL for the comma-separated failed rule names, in rule order; empty for a valid row."""
    return join_matching_names(
        {name: f"({rule}) IS NOT TRUE" for name, rule in rules.items()}
    )


def apply_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Add a `failed_rules` column listing the rules that each row fails."""
    return df.withColumn(FAILED_RULES, expr(failed_rules(rules)))


def split(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated rows into valid and rejected rows. Only rejected rows keep `failed_rules`."""
    return validated_df.filter(IS_VALID).drop(FAILED_RULES), validated_df.filter(
        f"NOT {IS_VALID}"
    )


def build_rule_report(df: DataFrame, rules: Rules) -> DataFrame:
    """For each rule, count the rows that fail it and those that fail only it, in a single pass."""

    def build_counts_sql(rule_name: str) -> str:
        conditions = {
            "rows_checked": "true",
            "rows_invalid": f"NOT {IS_VALID}",
            "rows_failed": f"find_in_set({quoted(rule_name)}, {FAILED_RULES}) > 0",
            "rows_failed_only": f"{FAILED_RULES} = {quoted(rule_name)}",
        }
        count_exprs = [
            f"coalesce(sum(if({condition}, count, 0)), 0) AS {column}"
            for column, condition in conditions.items()
        ]
        return f"struct({quoted(rule_name)} AS rule, {', '.join(count_exprs)})"

    result_counts_df = apply_rules(df, rules).groupBy(FAILED_RULES).count()
    rule_counts_df = result_counts_df.selectExpr(
        f"array({', '.join(map(build_counts_sql, rules))}) AS rules"
    )
    return rule_counts_df.selectExpr("inline(rules)")


def top_rejected_values(df: DataFrame, rules: Rules, n: int) -> DataFrame:
    """Return the `n` most frequent failing values per rule. Rule names must be column names."""
    stack_args = ", ".join(
        f"{quoted(name)}, string({name}), {rule}" for name, rule in rules.items()
    )
    failures_df = (
        df.filter(f"{valid_filter_sql(rules)} IS NOT TRUE")
        .selectExpr(f"stack({len(rules)}, {stack_args}) AS (rule, value, passed)")
        .filter("passed IS NOT TRUE")
        .groupBy("rule", "value")
        .agg(*alias_expressions(rows_failed="count(*)"))
    )
    return top_n_per_group(failures_df, ["rule"], "rows_failed DESC, value", n)

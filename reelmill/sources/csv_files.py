"""CSV readers with explicit schemas. Malformed lines are kept, and each row retains its raw text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, from_csv
from pyspark.sql.types import IntegralType, StructField, StructType

from reelmill.functions.sql import aggregate_columns, quoted
from reelmill.functions.text import integer
from reelmill.sources.text_files import (
    get_first_line,
    read_lines,
    get_folders_with_hidden_files,
    with_position,
)

CSV_GLOB = "*.csv"

# Spark's parser fails the job on a line with more fields than this.
_MAX_FIELDS = 20_480
_FIELD_PATTERN = r'(?:"(?:[^"\\]|\\.)*+")?+[^,]*+'


def read_csv(
    spark: SparkSession, folder: str, schema: StructType, mask: str = CSV_GLOB
) -> DataFrame:
    """Read all rows of the matching files, with the columns described in `parse_csv`."""
    lines_df = read_lines(
        spark.read, get_folders_with_hidden_files(spark, folder, mask), mask
    )
    return parse_csv(drop_headers(lines_df), schema)


def drop_headers(lines_df: DataFrame) -> DataFrame:
    """Drop the first line of each file and add a `position` column.

    Spark's built-in CSV reader would also drop lines consisting only of control characters. The
    broadcast has one row per file, comparable to the file listing Spark already keeps in memory.
    """
    positioned_df = with_position(lines_df)
    headers_df = (
        positioned_df.groupBy("position.file_path")
        .agg(*aggregate_columns("min", "position"))
        .select("position")
    )
    return positioned_df.join(broadcast(headers_df), "position", "left_anti")


def parse_csv(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse `line` into the columns of `schema` by position and add a `malformed` flag.

    A quoted field may contain commas and backslash-escaped quotes. Empty, missing and unparsable
    fields are null and extra fields are dropped. A line is malformed if it has the wrong number of
    fields or an unparsable field.
    """
    string_schema = ", ".join(f"`{name}` string" for name in [*schema.names, "_misfit"])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_misfit"}
    raw_cols = {field: f"_texts.`{field.name}`" for field in schema}
    cast_failure_conditions = [
        f"({raw_col} IS NOT NULL AND `{f.name}` IS NULL)"
        for f, raw_col in raw_cols.items()
    ]
    return (
        lines_df.withColumn(
            "_texts",
            from_csv(expr(_parsable_line_sql(len(schema))), string_schema, options),
        )
        .selectExpr(
            "*",
            *[_cast_field_sql(raw_col, field) for field, raw_col in raw_cols.items()],
        )
        .selectExpr(
            "*",
            f"_texts._misfit IS NOT NULL OR {' OR '.join(cast_failure_conditions)} AS malformed",
        )
        .drop("_texts")
    )


def read_delimited(
    spark: SparkSession, folder: str, schema: StructType, mask: str = CSV_GLOB
) -> DataFrame:
    """Read the matching files by splitting lines on every comma, with no quote handling.

    Files are treated as concatenated in name order: the first line is the header, and every line
    equal to it is dropped. Empty fields stay empty strings, missing fields are null, and
    `field_count` holds the number of fields in the line.
    """
    lines_df = read_lines(
        spark.read, get_folders_with_hidden_files(spark, folder, mask), mask
    )
    header = get_first_line(lines_df)
    body_df = lines_df if header is None else lines_df.filter(col("line") != header)
    cast_exprs = [
        _cast_field_sql(f"get(_texts, {index})", field)
        for index, field in enumerate(schema)
    ]
    parsed_df = body_df.selectExpr("*", "split(line, ',') AS _texts")
    return parsed_df.selectExpr("*", *cast_exprs, "size(_texts) AS field_count").drop(
        "_texts"
    )


def _parsable_line_sql(field_count: int) -> str:
    """Return SQL for `line`, replacing an oversized line's extra fields with one empty field."""
    prefix_pattern = quoted(rf"(?s)\A(?:{_FIELD_PATTERN},){{{field_count}}}")
    truncated_sql = f"coalesce(regexp_substr(line, {prefix_pattern}), line)"
    return f"if(octet_length(line) < {_MAX_FIELDS}, line, {truncated_sql})"


def _cast_field_sql(raw_sql: str, field: StructField) -> str:
    value_sql = (
        integer(raw_sql) if isinstance(field.dataType, IntegralType) else raw_sql
    )
    return f"try_cast({value_sql} AS {field.dataType.simpleString()}) AS `{field.name}`"

"""Strict, type-checked JSON parsing.

`from_json` coerces any value when the schema asks for a string, and rejects an entire array if one
element is malformed. Variants preserve each value's JSON type, so a bad value affects no others.
"""

from pyspark.sql import SparkSession


def allow_repeated_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only offers this per session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_with_sentinel(text: str) -> str:
    """Parse the text as the first element of a JSON array, with its hash appended as a sentinel.

    Spark stops parsing after the first value and would accept `{} junk`. The text cannot feasibly
    contain its own hash, so finding it as the second element shows the text was exactly one value.
    """
    return f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"


def extract_strict_object(parsed: str, text: str) -> str:
    """Unwrap `parse_with_sentinel(text)` if the text is exactly one JSON object, else null."""
    sentinel_matches = f"try_variant_get({parsed}, '$[1]', 'bigint') = xxhash64({text})"
    is_object = rf"rlike({text}, r'\A\s*\{{')"
    return f"if({sentinel_matches} AND {is_object}, try_variant_get({parsed}, '$[0]'), NULL)"


def get_field(record: str, key: str) -> str:
    """Return the value of `key` as a variant; null if it is missing or `record` isn't an object."""
    return f"try_variant_get({record}, '$.{key}')"


def get_array_field(record: str, key: str) -> str:
    """Return the value of `key` as an array of variants if it is a JSON array, else null."""
    return f"try_variant_get({record}, '$.{key}', 'array<variant>')"


def as_integer(variant: str) -> str:
    """Return the variant's value if it is a JSON integer that fits in 64 bits, else null."""
    return _as_type(variant, "BIGINT")


def as_string(variant: str) -> str:
    """Return the variant's value if it is a JSON string, else null."""
    return _as_type(variant, "STRING")


def as_strings(variant: str) -> str:
    """Return the variant's value if it is a non-empty array containing only strings, else null."""
    strings = _as_type(variant, "ARRAY<STRING>")
    # sort_array puts nulls first and, unlike a lambda, does not break whole-stage codegen.
    return f"if(get(sort_array({strings}), 0) IS NULL, NULL, {strings})"


def _as_type(variant: str, sql_type: str) -> str:
    return f"if(schema_of_variant({variant}) = '{sql_type}', try_cast({variant} AS {sql_type}), NULL)"

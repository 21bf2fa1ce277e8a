"""Strict string parsing. Unparseable values become null instead of failing the job."""

from reelmill.functions.sql import quoted

_INTEGER = r"[+-]?[0-9]+"


def matches(text: str, pattern: str) -> str:
    """Check that the entire text matches. Unlike `$`, this does not allow a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"rlike({text}, {quoted(anchored)})"


def integer(text: str, *, padded: bool = False) -> str:
    """Parse optionally signed ASCII digits as a bigint; `padded` allows surrounding whitespace."""
    pattern = rf"\s*{_INTEGER}\s*" if padded else _INTEGER
    return f"if({matches(text, pattern)}, try_cast({text} AS bigint), NULL)"


def is_blank(line: str) -> str:
    """Check whether the line is empty or contains only spaces and tabs."""
    return matches(line, r"[ \t]*")


def without_carriage_return(line: str) -> str:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def join_or_null(items: str, separator: str) -> str:
    """Join an array into a delimited string, or return null if the array is null or empty."""
    return (
        f"if(array_size({items}) > 0, array_join({items}, {quoted(separator)}), NULL)"
    )

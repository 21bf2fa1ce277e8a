"""Follow the braces of JSON text inside a task. No built-in function can match nested ones.

Where a scan stands is a state: twice the number of open braces, plus 1 inside a string.
"""

import json
import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle

# This module travels with the tasks, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BETWEEN_RECORDS = 0

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NON_BRACE_PATTERN = rf'[^{{}}"]++|{_STRING_PATTERN}'
# What can be skipped, then a brace, the quote of an unfinished string, or the end.
_NEXT_BRACE = re.compile(rf"(?:{_NON_BRACE_PATTERN})*+(.?)", re.DOTALL)
# The same, but also skipping objects that hold no other.
_NEXT_DELIMITER = re.compile(
    rf"(?:{_NON_BRACE_PATTERN}|\{{(?:{_NON_BRACE_PATTERN})*+\}})*+(.?)", re.DOTALL
)
_NEXT_BRACKET = re.compile(rf'(?:[^][{{}}"]++|{_STRING_PATTERN})*+(.?)', re.DOTALL)
_COMMA = re.compile(r"[ \t\r\n]*,[ \t\r\n]*")

# Python's reader is given at most about this many levels of nesting at a time.
_NESTING_LEVELS = 64


def iter_fragments(text: str, state: int) -> Iterator[tuple[str, bool, int | None]]:
    """Each piece that ends a record and whether it is all of it; then the rest and its state."""
    depth, start = divmod(state, 2)
    text, position = '"' * start + text, 0
    while True:
        if is_whole := depth == 0:
            start = text.find("{", position)
            if start < 0:
                yield "", False, BETWEEN_RECORDS
                return
            position, depth = start + 1, 1
        position, state = _find_closing_brace(text, position, depth)
        if state != BETWEEN_RECORDS:
            yield text[start:], False, state
            return
        yield text[start:position], is_whole, None
        depth = 0


def summarize_transitions(text: str) -> list[list[int]]:
    """What a chunk does to every state in which it could start, for `after` to look up.

    For a start outside and inside a string, it lists the end state and the finished records for
    each depth that the chunk closes, and last the end state for the first depth that it does not.
    """
    known = {}

    def from_between(position: int) -> tuple[int, int]:
        """Different starts soon arrive at the same record, and share the scan from there."""
        passed, state = [], BETWEEN_RECORDS
        while (
            not state
            and (position := text.find("{", position)) >= 0
            and position not in known
        ):
            passed.append(position)
            position, state = _find_closing_brace(text, position + 1, 1)
        state, records = (
            (state, -1) if state else known.get(position, (BETWEEN_RECORDS, 0))
        )
        for start in reversed(passed):
            records += 1
            known[start] = state, records
        return state, records

    summary = []
    for in_string in (0, 1):
        quoted = '"' * in_string + text
        outcomes = [*from_between(0)]
        position, state = _find_closing_brace(quoted, 0, 1)
        while not state:
            end_state, records = from_between(position - in_string)
            outcomes += [end_state, records + 1]
            position, state = _find_closing_brace(quoted, position, 1)
        summary.append([*outcomes, state])
    return summary


def apply_transition(summary: list[list[int]], state: int) -> tuple[int, int]:
    """The state after a chunk that starts in `state`, and the number of records that end in it."""
    depth, in_string = divmod(state, 2)
    *closed, still_open = summary[in_string]
    if 2 * depth < len(closed):
        return closed[2 * depth], closed[2 * depth + 1]
    return still_open + 2 * depth - len(closed), 0


def find_object_runs(piece: str, state: int) -> list[list[tuple[int, int]]]:
    """The spans of the objects that lie whole in a piece, one brace deep in its record.

    Objects with nothing but a comma between them form one series.
    """
    depth, shift = divmod(state, 2)
    text = '"' * shift + piece
    position = 0
    start = None
    series = []
    while (stop := _NEXT_BRACE.match(text, position))[1] in ("{", "}"):
        position, opens = stop.end(), stop[1] == "{"
        depth += 1 if opens else -1
        if opens and depth == 2:
            start = position - shift - 1
        elif not opens and depth == 1 and start is not None:
            if not (series and _COMMA.fullmatch(piece, series[-1][-1][1], start)):
                series.append([])
            series[-1].append((start, position - shift))
    return series


def parse_strict_object(text: str) -> dict | None:
    """The text's value if it is one strict JSON object, whatever its size and depth.

    Lists and objects that lie very deep are checked but come back empty, and integers beyond
    64 bits as null.
    """
    held, position, copied, depth = [[]], 0, 0, 0
    try:
        while (stop := _NEXT_BRACKET.match(text, position))[1] not in ("", '"'):
            position, opens = stop.end(), stop[1] in "[{"
            depth += opens
            if depth > 0 and depth % _NESTING_LEVELS == 0:
                held[-1].append(text[copied : position - opens])
                copied = position - opens
                if opens:
                    held.append([])
                else:
                    _parse_strict_value("".join(held.pop()))
                    held[-1].append("[]")
            depth -= not opens
        value = (
            _parse_strict_value("".join([*held[0], text[copied:]]))
            if len(held) == 1
            else None
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _parse_strict_value(text: str) -> object:
    def integer(digits: str) -> int | None:
        return (
            int(digits)
            if len(digits) <= 20 and -(2**63) <= int(digits) < 2**63
            else None
        )

    def refuse(constant: str) -> None:
        raise ValueError(constant)

    return json.loads(text, parse_int=integer, parse_constant=refuse)


def _find_closing_brace(text: str, position: int, depth: int) -> tuple[int, int]:
    """The position after the brace that closes `depth` open ones; or else the state at the end."""
    while depth:
        stop = _NEXT_DELIMITER.match(text, position)
        if stop[1] not in ("{", "}"):
            return len(text), 2 * depth + (stop[1] == '"')
        position = stop.end()
        depth += 1 if stop[1] == "{" else -1
    return position, BETWEEN_RECORDS

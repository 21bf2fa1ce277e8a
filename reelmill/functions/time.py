"""Calendar arithmetic on UTC epoch seconds, independent of the session time zone."""

from reelmill.functions.sql import quoted
from reelmill.functions.text import matches

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# The Unix epoch fell on a Thursday.
_MONDAY_TO_EPOCH = 3 * DAY

# Upstream timestamp format for profile versions, and a regex to validate it strictly.
_DOTTED_FORMAT = "dd.MM.yyyy'T'HH:mm:ss"
_DOTTED_PATTERN = r"\d{2}\.\d{2}\.(?!0000)\d{4}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def floor_to(seconds: str, interval: int) -> str:
    """Round `seconds` down to a multiple of `interval` seconds."""
    return f"(({seconds}) - pmod({seconds}, {interval}))"


def week_start(seconds: str) -> str:
    """Truncate `seconds` to the start of the week (Monday 00:00 UTC)."""
    return f"(({seconds}) - (pmod({seconds}, {WEEK}) + {_MONDAY_TO_EPOCH}) % {WEEK})"


def epoch_seconds(utc_time: str, *, ceiling: bool = False) -> str:
    """Convert a TIMESTAMP_NTZ to whole epoch seconds, rounding down unless `ceiling` is set."""
    elapsed = f"cast({utc_time} - TIMESTAMP_NTZ '1970-01-01' AS interval second)"
    return (
        f"bigint({'ceil' if ceiling else 'floor'}(cast({elapsed} AS decimal(19, 6))))"
    )


def parse_dotted_time(text: str) -> str:
    """Parse a timestamp such as `31.01.2024T15:01:38` to epoch seconds, or null if invalid."""
    parsed = f"try_to_timestamp(concat({text}, 'Z'), {quoted(_DOTTED_FORMAT + 'X')})"
    return f"if({matches(text, _DOTTED_PATTERN)}, unix_seconds({parsed}), NULL)"

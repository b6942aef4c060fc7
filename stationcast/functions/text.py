"""Functions for timestamps, numbers and labels in raw text. Unparseable input yields null instead of an error."""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign and surrounding spaces; no exponent, no decimal comma.
NUMBER_PATTERN = r" *+[+-]?+[0-9]++(?:\.[0-9]++)?+ *+"
MINUTE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"
OFFSET_PATTERN = "[+-][0-9]{4}"


class TimeFormat(NamedTuple):
    """A regex for the full string, and a replacement that rewrites its groups as ``yyyy-MM-dd[ HH:mm[:ss]]``."""

    pattern: str
    rewritten: str


_YEAR = "(?!0000)[0-9]{4}"
_PAIR = "[0-9]{2}"
_CLOCK = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECONDS = ":[0-5][0-9]"
_DATE = f"{_YEAR}-{_PAIR}-{_PAIR}"
_ZONE = f"Z|[+-]{_PAIR}:?{_PAIR}"
TIME_FORMATS = {
    "iso": TimeFormat(
        rf"({_DATE})[T ]({_CLOCK})(?:({_SECONDS})(?:\.[0-9]{{1,9}})?)?(?:{_ZONE})?",
        "$1 $2$3",
    ),
    "date": TimeFormat(f"({_DATE})", "$1"),
    "day_first": TimeFormat(
        rf"({_PAIR})\.({_PAIR})\.({_YEAR}) ({_CLOCK}(?:{_SECONDS})?)", "$3-$2-$1 $4"
    ),
}


def is_invalid_number(col: str, null_tokens: Iterable[str]) -> str:
    """Return a SQL predicate that matches non-null values that are neither numbers nor in ``null_tokens``."""
    valid_pattern = "|".join([NUMBER_PATTERN, *map(re.escape, null_tokens)])
    return rf"`{col}` NOT RLIKE r'^(?:{valid_pattern})\z'"


def all_plain_numbers(cols: Sequence[str]) -> str:
    """Return a SQL predicate that checks that every column holds an unpadded number or a dash.

    Uses a single regex match as a fast path for typical lines.
    """
    concat_args = ", ';', ".join(f"`{col}`" for col in cols)
    field_pattern = r"(?:-?+[0-9]++(?:\.[0-9]++)?+|-)"
    return rf"concat({concat_args}) RLIKE r'^{';'.join([field_pattern] * len(cols))}\z'"


def parse_compact_hour(col: str) -> Column:
    """Parse the first ten digits as a ``yyyyMMddHH`` timestamp, ignoring any trailing characters."""
    year, month, day, hour = (
        f"substr(`{col}`, {pos}, {length})"
        for pos, length in ((1, 4), (5, 2), (7, 2), (9, 2))
    )
    formatted_ts = f"concat({year}, '-', {month}, '-', {day}, ' ', {hour}, ':00')"
    return F.expr(
        f"IF(`{col}` RLIKE '^(?!0000)[0-9]{{10}}', try_cast({formatted_ts} AS TIMESTAMP_NTZ), NULL)"
    )


def drop_utc_offset(col: str) -> Column:
    """Return the first 16 characters if the rest is a UTC offset such as ``+0100``, otherwise null."""
    return F.expr(
        rf"IF(substr(`{col}`, 17) RLIKE r'^{OFFSET_PATTERN}\z', substr(`{col}`, 1, 16), NULL)"
    )


def _parse_minute(col: str, pattern: str) -> Column:
    return F.expr(
        rf"IF(`{col}` RLIKE r'^{pattern}\z', try_cast(substr(`{col}`, 1, 16) AS TIMESTAMP_NTZ), NULL)"
    )


def parse_minute(col: str) -> Column:
    """Parse a timestamp in the exact format ``yyyy-MM-ddTHH:mm``."""
    return _parse_minute(col, MINUTE_PATTERN)


def parse_wall_clock(col: str, fmt: str | TimeFormat | None = None) -> Column:
    """Parse a string as a wall-clock timestamp, ignoring any UTC offset and fractional seconds.

    ``fmt`` is a key of ``TIME_FORMATS`` or a custom ``TimeFormat``. If omitted, the string must be formatted
    exactly like ``2020-01-01T00:00+0100``.
    """
    if fmt is None:
        return _parse_minute(col, MINUTE_PATTERN + OFFSET_PATTERN)
    if isinstance(fmt, str) and fmt not in TIME_FORMATS:
        raise ValueError(f"unknown time format {fmt!r}; known are {list(TIME_FORMATS)}")
    pattern, replacement = TIME_FORMATS[fmt] if isinstance(fmt, str) else fmt
    anchored = rf"^(?:{pattern})\z"
    return F.when(
        F.col(col).rlike(anchored),
        F.regexp_replace(col, anchored, replacement).try_cast("timestamp_ntz"),
    )


def measure_label(parameter: str, unit: str) -> Column:
    """Format a measure label as ``parameter (unit)``."""
    return F.expr(f"concat(`{parameter}`, ' (', `{unit}`, ')')")

"""Expressions for parsing and formatting the mixed-format date strings in the feeds."""

import re
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlake.functions.columns import ColumnOrName, column

# Date formats accepted in addition to ISO. Patient and lab feeds are month-first; diagnosis and
# medication feeds are day-first.
MONTH_FIRST = ("MM/dd/yyyy",)
DAY_FIRST = ("dd-MM-yyyy", "dd/MM/yyyy")

# These patterns reject most invalid values before casting, because a failed cast is slow.
_DATE_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "(?:0[1-9]|1[0-2])",
    "dd": "[0-3][0-9]",
}
_OPTIONAL_TIME = "(?: [0-2][0-9]:[0-5][0-9]:[0-5][0-9])?"


def _layout_to_regex(date_format: str, suffix: str = "") -> str:
    pattern = re.escape(date_format)
    for token, token_pattern in _DATE_TOKEN_PATTERNS.items():
        pattern = pattern.replace(token, token_pattern)
    return rf"\A{pattern}{suffix}\z"


def parse_timestamp(text: ColumnOrName, formats: Sequence[str] = MONTH_FIRST) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss]`` or one of ``formats`` as ``timestamp_ntz``; null if invalid.

    A format is any arrangement of ``yyyy``, ``MM`` and ``dd``. Each value is parsed independently
    and must match exactly. It is rearranged into ISO order and cast, so the result does not
    depend on the session's time zone or parser policy.
    """
    text = column(text).cast("string")
    iso_text = F.when(text.rlike(_layout_to_regex("yyyy-MM-dd", _OPTIONAL_TIME)), text)
    for date_format in formats:
        date_parts = [
            text.substr(date_format.index(token) + 1, len(token))
            for token in _DATE_TOKEN_PATTERNS
        ]
        iso_text = iso_text.when(
            text.rlike(_layout_to_regex(date_format)), F.concat_ws("-", *date_parts)
        )
    return iso_text.try_cast("timestamp_ntz")


def parse_date(text: ColumnOrName, formats: Sequence[str] = MONTH_FIRST) -> Column:
    """Like :func:`parse_timestamp`, but return only the date."""
    return parse_timestamp(text, formats).cast("date")


def format_date(value: ColumnOrName) -> Column:
    """Format a date or timestamp as a ``yyyy-MM-dd`` string."""
    return column(value).cast("date").cast("string")


def format_audit_timestamp(timestamp: datetime | None = None) -> Column:
    """A moment, by default the present one, as UTC text like ``2026-01-31T23:59:00Z``."""
    timestamp = timestamp or datetime.now(timezone.utc)
    return F.lit(f"{timestamp.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}")

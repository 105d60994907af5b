"""Expressions for cleaning raw text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlake.functions.columns import ColumnOrName, column

# The label that reports show for a missing category.
UNKNOWN = "Unknown"

# Missing-value tokens in site deliveries, matched case-sensitively against the full, untrimmed cell.
MISSING_TOKENS = (
    "",
    "None",
    "none",
    "NULL",
    "null",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; a plain ``trim`` only removes spaces."""
    text = column(text)
    # Most text starts and ends in visible ASCII, which is far cheaper to check than to trim.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def normalize_label(value: ColumnOrName) -> Column:
    """Convert the value to a trimmed, lowercase string for label comparison."""
    return F.lower(strip(column(value).cast("string")))


def is_missing_token(
    text: ColumnOrName, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Check whether the text exactly matches a missing-value token."""
    return column(text).isin(*tokens)


def null_if_missing(
    text: ColumnOrName, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace missing-value tokens with null."""
    text = column(text)
    return F.when(~is_missing_token(text, tokens), text)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = column(text)
    return F.when(text != "", text)


def or_unknown(label: ColumnOrName) -> Column:
    """Replace null labels with ``Unknown``."""
    return F.coalesce(column(label), F.lit(UNKNOWN))


def dataset_name(path: ColumnOrName) -> Column:
    """Return a path's base name without its last extension. Leading dots are part of the name."""
    base_name = F.substring_index(column(path), "/", -1)
    return F.regexp_replace(base_name, r"(?s)\A(\.*+.+)\.[^.]*\z", "$1")

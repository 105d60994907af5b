"""Helpers for column names, which in this library often come from the data."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# ``to_json`` options that keep distinct rows distinct; the default formats drop microseconds.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def column(value: ColumnOrName) -> Column:
    """Reference a column by exact name, escaping dots and backticks. A Column is returned as is."""
    if isinstance(value, Column):
        return value
    return F.col("`" + value.replace("`", "``") + "`")


def deduplicate_column_names(
    names: Iterable[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Map each name to a column name that is unique under Spark's case-insensitive resolution.

    A name that collides with an earlier or a ``taken`` name gets the suffix ``_2``, ``_3``, etc.
    """
    used_names = {name.lower() for name in taken}
    name_mapping = {}
    for name in names:
        candidate, suffix = name, 1
        while not candidate or candidate.lower() in used_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        name_mapping[name] = candidate
    return name_mapping


def explode_rows(rows: Iterable[dict[str, object]]) -> Column:
    """Build a generator column for ``select`` that emits one row per dict of columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return F.inline(F.array(*structs))


def literal_map(entries: Mapping[str, object]) -> Column:
    """Build a map column from a small constant mapping. Looking up a missing key returns null."""
    return F.create_map(*[F.lit(item) for entry in entries.items() for item in entry])


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]

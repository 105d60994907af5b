"""Type inference and validation for string columns, based on a full scan.

Only values in strict JSON number syntax are treated as numeric. Codes such as ``007`` or ``+5``,
and integers beyond 64 bits, would be altered by a numeric cast, so their columns remain strings.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import column

KINDS = ("missing", "integer", "decimal", "boolean", "text")

_INTEGER = r"\A-?(?:0|[1-9][0-9]*+)"
_DECIMAL = rf"{_INTEGER}(?=.)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+\z"


def _classify_cell(cell: Column) -> Column:
    missing, integer, decimal, boolean, text = range(len(KINDS))
    numeric_kind = F.when(cell.rlike(_DECIMAL), decimal).when(
        cell.rlike(rf"{_INTEGER}\z") & cell.try_cast("bigint").isNotNull(), integer
    )
    return (
        F.when(cell.isNull(), missing)
        # Any string starting with a minus sign or a digit sorts between "-" and ":".
        .when(
            cell.between("-", ":") & (cell != "-Infinity"), numeric_kind.otherwise(text)
        )
        .when(cell.isin("Infinity", "-Infinity"), decimal)
        .when(
            F.octet_length(cell).between(4, 5) & F.lower(cell).isin("true", "false"),
            boolean,
        )
        .otherwise(text)
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Return each string column's ``column_name``, ``inferred_type`` and value counts by kind.

    Nulls count as missing and don't affect inference. A column is ``bigint`` if it has only
    integers, ``double`` if it has only integers and decimals, and ``boolean`` if it has only
    ``true`` and ``false`` (case-insensitive). All other columns, including those with no values,
    are ``string``. Runs as a single aggregation over all rows.
    """
    names = F.lit(df.columns).cast("array<string>")
    row_values = F.array(*map(column, df.columns)).cast("array<string>")
    kinds_df = df.select(F.posexplode(row_values)).select(
        "pos", _classify_cell(F.col("col")).alias("kind")
    )
    # Placeholder rows don't affect the counts, but keep every column listed for an empty input.
    placeholders_df = df.sparkSession.range(0, len(df.columns), numPartitions=1)
    counts = [
        F.count_if(F.col("kind") == i).alias(f"{kind}_count")
        for i, kind in enumerate(KINDS)
    ]
    counts_df = (
        kinds_df.union(placeholders_df.selectExpr("int(id)", "int(NULL)"))
        .groupBy("pos")
        .agg(*counts)
    )

    integer_count, decimal_count, boolean_count, text_count = (
        F.col(f"{kind}_count") for kind in KINDS[1:]
    )
    non_null_count = integer_count + decimal_count + boolean_count + text_count
    inferred_type = (
        F.when(non_null_count == 0, "string")
        .when(non_null_count == integer_count, "bigint")
        .when(non_null_count == integer_count + decimal_count, "double")
        .when(non_null_count == boolean_count, "boolean")
        .otherwise("string")
    )
    name = names[F.col("pos")].alias("column_name")
    return counts_df.select(
        name, inferred_type.alias("inferred_type"), *counts_df.columns[1:]
    )


def cast_columns(
    df: DataFrame, types: Mapping[str, str] | None = None, infer: bool = False
) -> DataFrame:
    """Cast the columns in ``types`` and, with ``infer``, the rest by :func:`infer_column_types`."""
    target_types = {
        name: dtype for name, dtype in (types or {}).items() if name in df.columns
    }
    if infer and (
        untyped_cols := [
            column(name) for name in df.columns if name not in target_types
        ]
    ):
        inferred_df = infer_column_types(df.select(*untyped_cols))
        target_types |= dict(
            inferred_df.select("column_name", "inferred_type").collect()
        )
    return df.withColumns(
        {name: column(name).cast(dtype) for name, dtype in target_types.items()}
    )


def check_types(df: DataFrame, types: Mapping[str, str]) -> None:
    """Validate that each column in ``types`` exists and all its values can be cast to its type."""
    if unknown := sorted(set(types) - set(df.columns)):
        raise ValueError(
            f"Types were given for {unknown}, but the columns are {df.columns}"
        )
    non_string_types = {
        name: dtype for name, dtype in types.items() if dtype != "string"
    }
    invalid_value_aggs = [
        F.min(F.when(column(name).try_cast(dtype).isNull(), column(name)))
        for name, dtype in non_string_types.items()
    ]
    examples: Sequence[str | None] = (
        df.agg(*invalid_value_aggs).first() if invalid_value_aggs else ()
    )
    for (name, dtype), example in zip(non_string_types.items(), examples):
        if example is not None:
            raise ValueError(f"Column {name} holds {example!r}, which is no {dtype}")

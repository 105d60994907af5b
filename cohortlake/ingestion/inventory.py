"""Schema discovery for free-form JSON records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import literal_map
from cohortlake.operators.ordered import with_row_number
from cohortlake.scratch import materialize
from cohortlake.sources.json_files import restore_number_literals, json_records

# Maps a JSON value's first character to its type; any other character indicates a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "{": "object",
    '"': "string",
}


def _infer_json_type(value: Column) -> Column:
    first_char = F.substring(
        F.coalesce(restore_number_literals(F.to_json(value)), F.lit("null")), 1, 1
    )
    return F.coalesce(
        literal_map(_JSON_TYPE_BY_FIRST_CHAR)[first_char], F.lit("number")
    )


def build_key_inventory(files: DataFrame) -> DataFrame:
    """List each top-level key, its value types, and the number of records with and without it."""
    entries = F.map_entries(F.from_json("record", "map<string,variant>"))
    # Add a null sentinel key to every record; its count is the total number of records.
    exploded_entries = F.explode(F.array_append(entries, F.lit(None)))
    key_counts = materialize(
        json_records(files)
        .select(exploded_entries.alias("entry"))
        .select(
            restore_number_literals(F.col("entry.key")).alias("key_name"), "entry.value"
        )
        .groupBy("key_name", _infer_json_type(F.col("value")).alias("kind"))
        .count()
        .groupBy("key_name")
        .agg(
            F.sum("count").alias("record_count"),
            F.sort_array(F.collect_list("kind")).alias("value_kinds"),
        )
    )
    total_records = key_counts.select(F.max("record_count")).scalar()
    return with_row_number(
        key_counts.dropna(subset="key_name"), [], ["key_name"], "position"
    ).select(
        "key_name",
        F.col("position").cast("int"),
        "record_count",
        (total_records - F.col("record_count")).alias("absent_count"),
        "value_kinds",
    )

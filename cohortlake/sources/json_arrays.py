"""Read records from JSON arrays that are too large for one task, regardless of line layout.

Each file is scanned as fragments delimited by closing braces. The parity of the preceding quotes
determines whether a fragment starts inside a string, and the brackets outside strings determine
its nesting depth. The first pass aggregates both per split, for each possible start state. The
second pass uses those totals to find the braces that close an array element and splits the text
there. Only the two boundary pieces of each split need to be merged with adjacent splits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cohortlake.operators.joins import lookup_join
from cohortlake.operators.relational import union_by_name
from cohortlake.scratch import materialize, cache_or_materialize
from cohortlake.sources.discovery import uri_to_path
from cohortlake.sources.json_files import record_texts
from cohortlake.sources.lines import (
    decode_latin_1,
    exact_path,
    is_large_file,
    read_lines,
)

_SPLIT_KEYS = ["_file", "_offset"]


def find_large_arrays(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the URIs of large files under ``paths`` that start like a JSON array."""
    fragments = read_lines(spark, paths, "}", is_large_file(spark)).filter(
        "_offset = 0"
    )
    is_array = F.min_by(F.col("text").rlike(r"\A[ \t\r\n]*+\["), "_position").alias(
        "opens"
    )
    array_files = fragments.groupBy("_metadata.file_path").agg(is_array).filter("opens")
    return sorted(row.file_path for row in array_files.collect())


def read_array_records(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read each object in the files' top-level arrays into a ``record`` column.

    The result matches a whole-file read: a file that is not valid UTF-8 is decoded entirely as
    Latin-1, and a file with invalid JSON anywhere yields no records. A file without records yields
    one row with its ``path`` and rejection ``reason``. Only a single element has to fit in a task.
    """
    fragments = _scan_fragments(
        read_lines(spark, [exact_path(uri) for uri in uris], "}")
    )
    splits = cache_or_materialize(_split_start_states(fragments))
    with_state = lookup_join(
        fragments, splits.filter("is_balanced"), _SPLIT_KEYS, "inner"
    )
    elements = _merge_boundary_pieces(materialize(_split_at_element_ends(with_state)))
    parsed = materialize(elements.select("_file", record_texts("text").alias("found")))

    unbalanced = splits.filter("NOT is_balanced").select("_file")
    reason = F.when(F.bool_or(F.isnull("found")), "invalid_json")
    reason = reason.when(F.sum(F.size("found")) == 0, "no_records").alias("reason")
    rejected = cache_or_materialize(
        union_by_name([parsed, unbalanced]).groupBy("_file").agg(reason).dropna()
    )
    accepted = lookup_join(parsed, rejected, ["_file"], "left_anti")
    return union_by_name(
        [
            accepted.select(F.explode("found").alias("record")),
            rejected.select(uri_to_path("_file").alias("path"), "reason"),
        ]
    )


def _scan_fragments(scan: DataFrame) -> DataFrame:
    """Add each fragment's quote count and depth deltas for starting outside or inside a string."""

    def bracket_balance(delimiters: Column) -> Column:
        return F.length(F.translate(delimiters, "]}", "")) - F.length(
            F.translate(delimiters, "[{", "")
        )

    text = F.concat("text", F.lit("}"))
    delimiters = F.regexp_replace(text, r'(?s)(?:\\.|[^"\\\[\]{}]++)++', "")
    fragments = scan.withColumns(
        {"text": text, "marks": delimiters, "size": F.col("_metadata.file_size")}
    )
    quote_count = F.length("marks") - F.length(F.replace("marks", F.lit('"')))
    outside_delta = bracket_balance(F.regexp_replace("marks", '"[^"]*+"?', ""))
    with_counts = fragments.withColumns(
        {"quotes": quote_count, "outside": outside_delta}
    )
    return with_counts.withColumn(
        "inside", bracket_balance(F.col("marks")) - F.col("outside")
    ).drop("marks")


def _split_start_states(fragments: DataFrame) -> DataFrame:
    """Compute each split's starting quote count and depth, plus file-level validity flags."""
    quotes_before = _sum_before(F.col("quotes"), _split_window())
    fragment_stats = fragments.withColumns(
        {"bytes": F.octet_length("text"), "is_utf8": F.is_valid_utf8("text")}
    ).drop("text")
    splits = (
        fragment_stats.withColumns(
            {
                "outside": _depth_delta(quotes_before),
                "inside": _depth_delta(quotes_before + 1),
            }
        )
        .groupBy(*_SPLIT_KEYS, "size")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("quotes", "outside", "inside", "bytes")
            ],
            F.bool_and("is_utf8").alias("is_utf8"),
        )
        .withColumn("first_quotes", _sum_before(F.col("quotes"), _file_window()))
    )
    depth_delta = _depth_delta(F.col("first_quotes"))
    by_file = Window.partitionBy("_file")
    # The scan appends an extra brace to an array's last fragment and drops any 3-byte BOM.
    has_extra_brace = (F.col("size") - F.sum("bytes").over(by_file)).isin(-1, 2)
    is_closed = (F.sum("quotes").over(by_file) % 2 == 0) & (
        F.sum(depth_delta).over(by_file) == -1
    )
    return splits.select(
        *_SPLIT_KEYS,
        "first_quotes",
        _sum_before(depth_delta, _file_window()).alias("first_depth"),
        F.bool_and("is_utf8").over(by_file).alias("is_utf8"),
        (has_extra_brace & is_closed).alias("is_balanced"),
    )


def _split_at_element_ends(fragments: DataFrame) -> DataFrame:
    """Group each split's text into 0-indexed pieces; ``closes`` flags those ending an element."""
    quotes_before = F.col("first_quotes") + _sum_before(
        F.col("quotes"), _split_window()
    )
    depth = F.col("first_depth") + F.sum(_depth_delta(F.col("earlier"))).over(
        _split_window()
    )
    return (
        fragments.withColumn("earlier", quotes_before)
        .withColumn(
            "closes", ((F.col("earlier") + F.col("quotes")) % 2 == 0) & (depth == 1)
        )
        .withColumn("piece", _sum_before(F.col("closes").cast("int"), _split_window()))
        .groupBy(*_SPLIT_KEYS, "is_utf8", "piece")
        .agg(*_concat_aggregates("_position"))
    )


def _merge_boundary_pieces(pieces: DataFrame) -> DataFrame:
    """Merge pieces across splits, then decode each segment and wrap it as a JSON array.

    A segment runs to the end of an object or of the file. A file is valid if and only if all of
    its wrapped segments are.
    """
    is_interior = (F.col("piece") > 0) & F.col("closes")
    # Each split has at most two boundary pieces, which bounds the size of this window.
    segment_index = _sum_before(F.col("closes").cast("int"), _file_window("piece"))
    boundary_pieces = pieces.filter(~is_interior).withColumn("number", segment_index)
    merged = boundary_pieces.groupBy("_file", "is_utf8", "number").agg(
        *_concat_aggregates("_offset", "piece")
    )

    decoded = F.when(F.col("is_utf8"), F.col("text")).otherwise(
        decode_latin_1(F.col("text"))
    )
    prefix = F.when(F.col("number") == 0, "").otherwise("[[]")
    tail = F.left(decoded, F.length(decoded) - 1)
    body = F.when(F.col("closes"), F.concat(decoded, F.lit("]"))).otherwise(tail)
    wrapped = F.concat(prefix, body).alias("text")
    return union_by_name([pieces.filter(is_interior), merged]).select("_file", wrapped)


def _concat_aggregates(*order: str) -> list[Column]:
    sorted_parts = F.sort_array(F.collect_list(F.struct(*order, "text")))
    return [
        F.array_join(sorted_parts["text"], "").alias("text"),
        F.bool_or("closes").alias("closes"),
    ]


def _depth_delta(quotes_before: Column) -> Column:
    return F.when(quotes_before % 2 == 0, F.col("outside")).otherwise(F.col("inside"))


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value


def _split_window() -> WindowSpec:
    return Window.partitionBy(*_SPLIT_KEYS).orderBy("_position")


def _file_window(*tiebreakers: str) -> WindowSpec:
    return Window.partitionBy("_file").orderBy("_offset", *tiebreakers)

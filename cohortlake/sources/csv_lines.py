"""Reassemble multiline CSV records from files that are split across tasks.

A task that starts mid-file can't know whether it is inside a quoted cell. However, each line has
only two state transitions, one per initial quote state. Lines without quotes preserve the state, a
few lines toggle it, and most lines with quotes end in the same state regardless of the initial one.
From the first such synchronization point on, a split's records are resolved locally. Only the lines
before it, and any unterminated record at the end of the split, need a second, file-level pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.ordered import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from cohortlake.operators.skew import HeavyKeys, find_heavy_keys
from cohortlake.scratch import materialize_with_count
from cohortlake.sources.discovery import ORIGIN_COLUMNS
from cohortlake.sources.lines import is_blank, strip_trailing_cr

_ORDER = ["_offset", "_position"]
# Matches zero or more complete cells followed by an unterminated quoted cell.
_UNCLOSED_QUOTE = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def assemble_records(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the file headers and data records, each as ``text`` with its first line's origin.

    Blank lines between records are skipped. Raises ``ValueError`` if a file ends inside quotes.
    """
    split_keys = ["_file", "_offset"]
    fragments_df = _merge_continuation_lines(
        lines_df, split_keys, F.lit(None).cast("boolean"), HeavyKeys(split_keys)
    )
    fragments_df, unresolved_count = materialize_with_count(
        fragments_df, "NOT is_whole"
    )
    unresolved_df = fragments_df.filter("NOT is_whole").select(*ORIGIN_COLUMNS, "text")
    resolved_df = _merge_continuation_lines(
        unresolved_df,
        ["_file"],
        F.lit(False),
        find_heavy_keys(unresolved_df, ["_file"], unresolved_count),
    )
    resolved_df, unterminated_count = materialize_with_count(
        resolved_df, "NOT is_whole"
    )
    if unterminated_count:
        malformed_file = (
            resolved_df.filter("NOT is_whole").agg(F.min("_file")).first()[0]
        )
        raise ValueError(f"{malformed_file} ends inside a quoted cell")

    def clean_records(records_df: DataFrame) -> DataFrame:
        non_blank_df = records_df.filter(~is_blank("text"))
        return non_blank_df.select(
            *ORIGIN_COLUMNS, strip_trailing_cr("text").alias("text")
        )

    data_df = fragments_df.filter("is_whole").unionByName(
        resolved_df.filter("NOT is_first")
    )
    return clean_records(resolved_df.filter("is_first")), clean_records(data_df)


def _merge_continuation_lines(
    df: DataFrame, keys: Sequence[str], starts_in_quotes: Column, heavy_keys: HeavyKeys
) -> DataFrame:
    """Append each line to the previous one in its group if that one is known to end inside quotes.

    ``starts_in_quotes`` is the group's initial quote state, or null if unknown. A fragment
    ``is_whole`` if it is known to be a complete record, and ``is_first`` if only blank lines
    precede it.
    """
    text = F.col("text")
    opens_quote = F.col("opens")
    stays_quoted = F.col("stays")
    transitions = {
        "opens": text.contains('"') & text.rlike(_UNCLOSED_QUOTE),
        "stays": ~text.contains('"')
        | F.concat(F.lit('"'), text).rlike(_UNCLOSED_QUOTE),
    }
    running_aggs = {
        "swaps": running_sum((opens_quote & ~stays_quoted).cast("int")),
        "follows_text": running_max(~is_blank(text)),
    }
    df = with_running_aggregates(
        df.withColumns(transitions), keys, _ORDER, running_aggs, heavy_keys
    )

    # Derive each line's initial state from the last synchronization point and the toggles since.
    is_toggled = F.coalesce("swaps", F.lit(0)) % 2 == 1
    sync_point = F.when(
        opens_quote == stays_quoted,
        F.struct(*_ORDER, (opens_quote != is_toggled).alias("unswapped")),
    )
    df = with_running_aggregates(
        df, keys, _ORDER, {"certain": running_max(sync_point)}, heavy_keys
    )
    df = df.withColumn(
        "is_inside", F.coalesce("certain.unswapped", starts_in_quotes) != is_toggled
    )

    in_quotes = F.col("is_inside")
    start = F.when(~in_quotes.eqNullSafe(True), F.struct(*_ORDER))
    df = with_running_aggregates(
        df, keys, _ORDER, {"last_start": running_max(start)}, heavy_keys
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct(*_ORDER, text)))
    ends_record = ~F.when(in_quotes, stays_quoted).otherwise(opens_quote)
    fragments_df = df.groupBy(
        *keys, F.coalesce(start, "last_start").alias("start")
    ).agg(
        F.array_join(sorted_lines["text"], "\n").alias("text"),
        (F.bool_and(in_quotes.isNotNull()) & F.bool_or(ends_record)).alias("is_whole"),
        F.bool_or(~F.col("follows_text").eqNullSafe(True)).alias("is_first"),
    )
    return fragments_df.select("_file", "start.*", "text", "is_whole", "is_first")

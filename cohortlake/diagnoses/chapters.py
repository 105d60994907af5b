"""Map diagnosis codes to ICD-10 chapters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import ColumnOrName, column
from cohortlake.functions.text import or_unknown, strip
from cohortlake.operators.joins import lookup_join

CATEGORY_LENGTH = 3


def category(code: ColumnOrName) -> Column:
    """Return the three-character ICD-10 category of a code."""
    return F.substring(column(code), 1, CATEGORY_LENGTH)


def parse_code_ranges(chapters: DataFrame) -> DataFrame:
    """Split ``code_range`` into trimmed ``first_code`` and ``last_code`` columns."""
    bounds = F.split("code_range", "-")
    return chapters.withColumns(
        {"first_code": strip(bounds[0]), "last_code": strip(bounds[1])}
    )


def _first_char_code(code: ColumnOrName) -> Column:
    return F.least(F.ascii(column(code)), F.lit(127))


def with_chapter(
    df: DataFrame,
    chapters: DataFrame,
    code: ColumnOrName = "icd10_code",
    name: str = "chapter_name",
) -> DataFrame:
    """Add the first listed chapter whose range contains the raw code, or ``Unknown`` if none does.

    The full code is compared, so ``E74.3`` falls outside a range ending at ``E74``; pass the code's
    :func:`category` to include it. Ranges are indexed by initial letter, which turns the range
    lookup into an equi-join with at most one match per row.
    """
    code = column(code)
    chapter_range = F.struct("line_no", "first_code", "last_code", "chapter_name")
    initials = F.sequence(_first_char_code("first_code"), _first_char_code("last_code"))
    range_index = (
        parse_code_ranges(chapters)
        .withColumn("_initial", F.explode(initials))
        .groupBy("_initial")
        .agg(F.sort_array(F.collect_list(chapter_range)).alias("_ranges"))
    )
    matching_ranges = F.filter(
        "_ranges", lambda r: code.between(r["first_code"], r["last_code"])
    )
    return (
        lookup_join(
            df.withColumn("_initial", _first_char_code(code)), range_index, ["_initial"]
        )
        .withColumn(name, or_unknown(F.get(matching_ranges, 0)["chapter_name"]))
        .drop("_initial", "_ranges")
    )

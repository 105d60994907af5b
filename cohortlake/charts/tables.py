"""Transform reports and refined tables into chart datasets."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.cohorts.unified import fanout_factors
from cohortlake.functions.columns import explode_rows, literal_map
from cohortlake.functions.dates import parse_timestamp
from cohortlake.functions.measures import is_finite, nan_to_null
from cohortlake.functions.text import normalize_label, or_unknown
from cohortlake.labs.results import TREND_TESTS, filter_tests
from cohortlake.operators.relational import union_by_name, top_k
from cohortlake.operators.sampling import sample_per_group
from cohortlake.scratch import materialize

# Clinical significance values shown in the variant chart.
VARIANT_SERIES = ("Pathogenic", "Likely Pathogenic", "Uncertain Significance", "Benign")
TOP_SITES = 10


def get_summary_bars(summary: DataFrame, summary_type: str) -> DataFrame:
    """Return the non-null categories and their counts for one ``type`` of the patient summary."""
    bars = summary.filter(
        (F.col("type") == summary_type) & F.col("category").isNotNull()
    )
    return bars.select("category", "count")


def get_diagnosis_bars(top_chapters: DataFrame) -> DataFrame:
    """Assign plot positions to the top-k chapters by ascending patient count."""
    bars = F.sort_array(F.collect_list(F.struct("patient_count", "chapter_name")))
    return (
        top_chapters.dropna()
        .select(F.posexplode(bars).alias("index", "bar"))
        .select(
            (F.col("index") + 1).alias("position"),
            "bar.chapter_name",
            "bar.patient_count",
        )
    )


def lab_series(
    labs: DataFrame, test_names: Sequence[str] = TREND_TESTS, parsed: bool = False
) -> DataFrame:
    """Compute the mean value of each test at each collection time.

    Set ``parsed`` if ``collection_date`` is already parsed, as it is in the flagged results.
    """
    collected_at = (
        F.col("collection_date") if parsed else parse_timestamp("collection_date")
    )
    return (
        filter_tests(labs, test_names, any_case=True)
        .groupBy("test_name", collected_at.alias("collected_at"))
        .agg(F.avg(nan_to_null("test_value")).alias("mean_value"))
        .dropna(subset="collected_at")
    )


def _with_series(variants: DataFrame) -> DataFrame:
    series_map = literal_map({name.lower(): name for name in VARIANT_SERIES})
    labelled = variants.withColumn(
        "series", series_map[normalize_label("clinical_significance")]
    )
    return labelled.dropna(subset=["series", "read_depth", "allele_frequency"])


def variant_points(variants: DataFrame) -> DataFrame:
    """Return read depth and allele frequency per call with a significance in ``VARIANT_SERIES``."""
    return _with_series(variants).select("series", "read_depth", "allele_frequency")


def sample_variant_points(
    variants: DataFrame, per_series: int = 500, seed: int = 0
) -> DataFrame:
    """Return a uniform, reproducible sample of each series, with its size before sampling."""
    point_cols = ["variant_id", "read_depth", "allele_frequency"]
    points = (
        _with_series(variants)
        .filter(is_finite("allele_frequency"))
        .select("series", *point_cols)
    )
    sampled = sample_per_group(points, "series", per_series, seed)
    return sampled.select(
        "series", F.col("group_size").alias("series_size"), *point_cols
    )


def build_high_risk_panels(
    patients: DataFrame, row_counts: DataFrame, k: int = TOP_SITES
) -> DataFrame:
    """Aggregate the cohort by raw sex value, by its top ``k`` sites, and in total.

    ``row_counts`` holds the per-source row counts for each patient ID in the cohort. The output
    column ``row_count``, the number of rows in the unified table, is derived from these counts,
    so that table is never built or read.
    """
    unified_row_count = math.prod(fanout_factors(), start=F.col("count"))
    members = materialize(
        patients.groupBy("patient_id", "sex", "site")
        .count()
        .join(row_counts, "patient_id")
        .select("patient_id", "sex", "site", unified_row_count.alias("rows"))
    )
    agg_exprs = [
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.count_distinct("patient_id").alias("patient_count"),
    ]

    def count_by(col_name: str) -> DataFrame:
        return members.groupBy(or_unknown(col_name).alias("category")).agg(*agg_exprs)

    panels = {
        "sex": count_by("sex"),
        "site": top_k(count_by("site"), "row_count", "category", k),
        "total": members.agg(F.lit("all").alias("category"), *agg_exprs),
    }
    return union_by_name(
        [df.select(F.lit(name).alias("panel"), "*") for name, df in panels.items()]
    )


def get_quality_bars(report: DataFrame) -> DataFrame:
    """Unpivot the quality report into two stacked bars per file, each offset by ``bottom``."""
    duplicates = F.col("duplicates_removed")
    nulls = F.col("nulls_handled")
    bars = [
        {"series": "Duplicates Removed", "count": duplicates, "bottom": 0},
        {"series": "Nulls Handled", "count": nulls, "bottom": duplicates},
    ]
    return report.select("source", "file_no", "dataset", explode_rows(bars))

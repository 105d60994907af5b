"""Filtering for high-confidence pathogenic variant calls, with counts of rows dropped per stage."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.measures import exceeds
from cohortlake.functions.text import normalize_label
from cohortlake.operators.cleaning import deduplicate_with_counts, nans_to_nulls

# Clinical significance labels, after stripping and lowercasing.
PATHOGENIC_LABELS = ("pathogenic", "likely pathogenic")
BENIGN_LABELS = ("benign", "likely benign")

LOCUS = ("chromosome", "start_pos", "ref_allele", "alt_allele")

_STAGES = ("non_pathogenic_removed", "low_confidence_removed", "low_depth_removed")


def is_pathogenic() -> Column:
    """Whether a call is labelled pathogenic or likely pathogenic."""
    return normalize_label("clinical_significance").isin(*PATHOGENIC_LABELS)


def is_benign() -> Column:
    """Check whether a call is labelled benign or likely benign."""
    return normalize_label("clinical_significance").isin(*BENIGN_LABELS)


def filter_complete_loci(variants: DataFrame) -> DataFrame:
    """Return the calls whose locus columns are all non-null."""
    return variants.filter(
        reduce(operator.and_, [F.col(name).isNotNull() for name in LOCUS])
    )


@dataclass(frozen=True)
class VariantFilter:
    """Keeps pathogenic calls strictly above both thresholds, skipping any whose column is missing."""

    min_frequency: float = 0.70
    min_depth: int = 100

    def _tests(self, variants: DataFrame) -> list[Column]:
        def check_if_present(column_name: str, predicate: Column) -> Column:
            return predicate if column_name in variants.columns else F.lit(True)

        return [
            is_pathogenic(),
            check_if_present(
                "allele_frequency", exceeds("allele_frequency", self.min_frequency)
            ),
            check_if_present("read_depth", F.col("read_depth") > self.min_depth),
        ]

    def passes(self, variants: DataFrame) -> Column:
        """Build a predicate that is true for calls in ``variants`` that pass every check."""
        return reduce(operator.and_, self._tests(variants))

    def apply(self, variants: DataFrame) -> DataFrame:
        """Return the distinct passing calls, unmodified. Filtering first reduces the shuffle."""
        return variants.filter(self.passes(variants)).distinct()

    def funnel(
        self, variants: DataFrame, dataset: str = "genomics_variants"
    ) -> DataFrame:
        """Count input rows, output rows, duplicates, and rejected rows by first failed check."""
        failure_conditions = [
            ~F.coalesce(predicate, F.lit(False)) for predicate in self._tests(variants)
        ]
        failed_stage = F.coalesce(
            *[
                F.when(condition, name)
                for condition, name in zip(failure_conditions, _STAGES)
            ]
        )
        rows_in = F.coalesce(F.sum("copies"), F.lit(0))
        distinct_calls = deduplicate_with_counts(nans_to_nulls(variants)).select(
            "copies", failed_stage.alias("stage")
        )
        return distinct_calls.agg(
            F.lit(dataset).alias("dataset"),
            rows_in.alias("rows_in"),
            (rows_in - F.count("*")).alias("duplicates_removed"),
            *[F.count_if(F.col("stage") == name).alias(name) for name in _STAGES],
            F.count_if(F.col("stage").isNull()).alias("rows_out"),
        )

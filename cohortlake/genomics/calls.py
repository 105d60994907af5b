"""Variant call checks: label conflicts, recurrent variants and filter threshold sensitivity."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import explode_rows
from cohortlake.genomics.filtering import (
    LOCUS,
    VariantFilter,
    is_benign,
    is_pathogenic,
    filter_complete_loci,
)
from cohortlake.operators.cleaning import nans_to_nulls
from cohortlake.scratch import materialize
from cohortlake.session import shuffle_partitions


def find_label_conflicts(variants: DataFrame) -> DataFrame:
    """Find loci with both pathogenic and benign calls, deduplicating calls before counting."""
    pathogenic_count = F.count_if(is_pathogenic())
    benign_count = F.count_if(is_benign())
    return (
        nans_to_nulls(filter_complete_loci(variants))
        .distinct()
        .groupBy(*LOCUS)
        .agg(
            pathogenic_count.alias("pathogenic_calls"),
            benign_count.alias("benign_calls"),
            (F.count("*") - pathogenic_count - benign_count).alias("other_calls"),
            F.count_distinct("patient_ref").alias("patient_count"),
        )
        .filter((F.col("pathogenic_calls") > 0) & (F.col("benign_calls") > 0))
    )


def find_frequent_loci(variants: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find loci that account for at least ``min_share`` of calls, without shuffling rare loci.

    The first pass builds a Misra-Gries summary of at most ``2 / min_share`` candidates, which is
    guaranteed to include every frequent locus. The second pass counts only those candidates.
    """
    calls = filter_complete_loci(variants).select(
        *LOCUS, F.xxhash64(*LOCUS).alias("locus")
    )
    summary = calls.coalesce(shuffle_partitions(variants.sparkSession)).freqItems(
        ["locus"], support=min_share / 2
    )
    candidates = materialize(
        summary.select(F.explode("locus_freqItems").alias("locus"))
    )
    return (
        calls.join(F.broadcast(candidates), "locus", "left_semi")
        .groupBy(*LOCUS)
        .agg(F.count("*").alias("call_estimate"))
        .withColumn("total_calls", calls.select(F.count("*")).scalar())
        .filter(F.col("call_estimate") / F.col("total_calls") >= min_share)
    )


def sweep_thresholds(
    variants: DataFrame,
    frequency_percents: Sequence[int] = (50, 60, 70, 80, 90),
    depth_limits: Sequence[int] = (20, 50, 100, 200),
) -> DataFrame:
    """Count the calls and carriers that pass the filter for each combination of thresholds."""
    thresholds = {
        f"over_{p}_{d}": (p, d) for p, d in product(frequency_percents, depth_limits)
    }
    prefilter = VariantFilter(min(frequency_percents) / 100, min(depth_limits))
    frequency = F.col("allele_frequency")
    depth = F.col("read_depth")
    pass_counts = [
        F.count_if((frequency > percent / 100) & (depth > depth_limit)).alias(name)
        for name, (percent, depth_limit) in thresholds.items()
    ]
    has_patient_ref = F.col("patient_ref").isNotNull()
    totals = explode_rows(
        {
            "frequency_percent": percent,
            "depth_limit": depth_limit,
            "variant_count": F.sum(name),
            "patient_count": F.count_if(has_patient_ref & (F.col(name) > 0)),
        }
        for name, (percent, depth_limit) in thresholds.items()
    )
    return (
        prefilter.apply(variants)
        .groupBy("patient_ref")
        .agg(*pass_counts)
        .select(totals)
        .fillna(0)
    )

"""Genomics jobs."""

from pyspark.sql import DataFrame, SparkSession

from cohortlake.genomics import calls, genes
from cohortlake.genomics.filtering import VariantFilter
from cohortlake.quality.lineage import append_manifests
from cohortlake.sources import Lake, LakeSpec, Sources, SourceSpec

FILTERED_TABLE = "genomics_filtered"


def filtered_variants(
    spark: SparkSession,
    source: SourceSpec,
    lake: LakeSpec = None,
    min_frequency: float = VariantFilter.min_frequency,
    min_depth: int = VariantFilter.min_depth,
) -> DataFrame:
    """Write distinct pathogenic calls above the frequency and depth thresholds to the refined zone."""
    variants = Sources.of(spark, source)["variants"]
    zone = Lake.of(spark, lake).refined
    refined_df = zone.write(
        FILTERED_TABLE, VariantFilter(min_frequency, min_depth).apply(variants)
    )
    append_manifests(zone, FILTERED_TABLE)
    return refined_df


def variant_filter_funnel(
    spark: SparkSession,
    source: SourceSpec,
    min_frequency: float = VariantFilter.min_frequency,
    min_depth: int = VariantFilter.min_depth,
) -> DataFrame:
    """Count the variant rows removed at each stage of the filter."""
    return VariantFilter(min_frequency, min_depth).funnel(
        Sources.of(spark, source)["variants"]
    )


def variant_hotspots(
    spark: SparkSession, source: SourceSpec, lake: LakeSpec = None
) -> DataFrame:
    """Publish the top five genes by number of high-confidence pathogenic calls."""
    confident_calls = VariantFilter().apply(Sources.of(spark, source)["variants"])
    return Lake.of(spark, lake).consumption.write(
        "variant_hotspots", genes.find_hotspots(confident_calls)
    )


def allele_frequency_stats(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Compute per-gene allele frequency statistics over all calls, as a baseline for hotspots."""
    return genes.compute_frequency_statistics(Sources.of(spark, source)["variants"])


def cancer_gene_burden(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Count high-confidence pathogenic calls, genes and carriers per associated cancer."""
    variants, gene_reference = Sources.of(spark, source).tables(
        "variants", "gene_reference"
    )
    return genes.compute_cancer_burden(VariantFilter().apply(variants), gene_reference)


def gene_chapter_association(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Compute the carrier vs. non-carrier odds ratio for every gene and diagnosis chapter."""
    table_names = ("variants", "diagnoses", "gene_reference", "icd_chapters")
    return genes.compute_chapter_odds_ratios(
        *Sources.of(spark, source).tables(*table_names)
    )


def variant_label_conflicts(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Find variants labelled pathogenic in some calls and benign in others."""
    return calls.find_label_conflicts(Sources.of(spark, source)["variants"])


def variant_threshold_sweep(spark: SparkSession, source: SourceSpec) -> DataFrame:
    """Count the calls and carriers that pass alternative frequency and depth thresholds."""
    return calls.sweep_thresholds(Sources.of(spark, source)["variants"])


def approx_frequent_variants(
    spark: SparkSession, source: SourceSpec, min_share: float = 0.001
) -> DataFrame:
    """Find recurrent variants (heavy hitters) in a large dataset of mostly unique variants."""
    return calls.find_frequent_loci(Sources.of(spark, source)["variants"], min_share)

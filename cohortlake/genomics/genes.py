"""Gene-level variant analysis: hotspots, cancer burden and diagnosis associations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.diagnoses.chapters import with_chapter
from cohortlake.functions.text import or_unknown
from cohortlake.genomics.filtering import is_pathogenic
from cohortlake.operators.joins import lookup_join
from cohortlake.operators.quantiles import OUTER_QUARTILES, describe
from cohortlake.operators.relational import most_frequent, sort_rows, union_by_name
from cohortlake.scratch import materialize

TOP_GENES = 5

# Added to each cell of a 2x2 contingency table to keep the odds ratio finite when a count is zero.
_CONTINUITY_CORRECTION = 0.5


def find_hotspots(variants: DataFrame, k: int = TOP_GENES) -> DataFrame:
    """Return allele frequency statistics for the ``k`` genes with the most pathogenic calls."""
    pathogenic_calls = variants.filter(is_pathogenic())
    top_genes = F.broadcast(most_frequent(pathogenic_calls, "gene", k))
    top_gene_calls = pathogenic_calls.join(top_genes, "gene", "left_semi")
    return sort_rows(
        compute_frequency_statistics(top_gene_calls),
        "variant_count",
        ascending=False,
        ties=["gene"],
    )


def compute_frequency_statistics(variants: DataFrame) -> DataFrame:
    """Compute the count, mean and exact quartiles of non-missing allele frequencies per gene."""
    return describe(variants, ["gene"], "allele_frequency", OUTER_QUARTILES).select(
        "gene",
        F.col("value_count").alias("variant_count"),
        F.col("mean").alias("mean_allele_frequency"),
        *OUTER_QUARTILES,
    )


def compute_cancer_burden(variants: DataFrame, genes: DataFrame) -> DataFrame:
    """Count calls, genes and carriers per associated cancer, using ``Unknown`` if there is none."""
    cancers = F.array_distinct(F.array_compact("associated_cancers"))
    return (
        lookup_join(variants, genes.select("gene", cancers.alias("cancers")), ["gene"])
        .withColumn("cancer", F.explode_outer("cancers"))
        .groupBy(or_unknown("cancer").alias("cancer"))
        .agg(
            F.count("*").alias("variant_count"),
            F.count_distinct("gene").alias("gene_count"),
            F.count_distinct("patient_ref").alias("patient_count"),
        )
    )


def compute_chapter_odds_ratios(
    variants: DataFrame, diagnoses: DataFrame, genes: DataFrame, chapters: DataFrame
) -> DataFrame:
    """Compute a 2x2 table of sequenced patients and its odds ratio per reference gene and chapter."""
    counts = materialize(_count_carriers(variants, diagnoses, genes, chapters))
    is_chapter_total = F.col("gene").isNull()
    is_gene_total = F.col("chapter_name").isNull()
    carrier_counts = counts.filter(is_gene_total).select(
        "gene", F.col("count").alias("carriers")
    )
    affected_counts = counts.filter(is_chapter_total).select(
        "chapter_name", F.col("count").alias("affected")
    )
    total_patients = counts.select(F.coalesce(F.max("count"), F.lit(0))).scalar()
    chapter_names = chapters.select(F.collect_set("chapter_name")).scalar()

    affected_carriers = F.col("count")
    cells = {
        "carriers_with": affected_carriers,
        "carriers_without": F.col("carriers") - affected_carriers,
        "others_with": F.col("affected") - affected_carriers,
        "others_without": total_patients
        - F.col("carriers")
        - F.col("affected")
        + affected_carriers,
    }
    a, b, c, d = (F.col(name) + _CONTINUITY_CORRECTION for name in cells)
    return (
        genes.select("gene", chapter_names.alias("chapter_names"))
        .select("gene", F.explode("chapter_names").alias("chapter_name"))
        .join(counts, ["gene", "chapter_name"], "left")
        .join(carrier_counts, "gene", "left")
        .join(affected_counts, "chapter_name", "left")
        .fillna(0)
        .select(
            "gene", "chapter_name", *[cell.alias(name) for name, cell in cells.items()]
        )
        .withColumn("odds_ratio", a * d / (b * c))
    )


def _count_carriers(
    variants: DataFrame, diagnoses: DataFrame, genes: DataFrame, chapters: DataFrame
) -> DataFrame:
    """Count sequenced patients per gene and chapter. As in ``cube``, null marks a marginal total.

    The per-patient gene and chapter sets are bounded by the sizes of the two lookup tables.
    """
    reference_genes = genes.select("gene", F.col("gene").alias("listed_gene"))
    calls = lookup_join(variants, reference_genes, ["gene"]).select(
        F.col("patient_ref").alias("patient_id"),
        F.when(is_pathogenic(), F.col("listed_gene")).alias("gene"),
        F.lit(True).alias("is_sequenced"),
    )
    patient_chapters = with_chapter(diagnoses, chapters).select(
        "patient_id", "chapter_name"
    )
    return (
        union_by_name([calls, patient_chapters])
        .filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.bool_or("is_sequenced").alias("is_sequenced"),
            F.array_append(F.collect_set("gene"), F.lit(None)).alias("genes"),
            F.array_append(F.collect_set("chapter_name"), F.lit(None)).alias(
                "chapters"
            ),
        )
        .filter("is_sequenced")
        .withColumn("gene", F.explode("genes"))
        .withColumn("chapter_name", F.explode("chapters"))
        .groupBy("gene", "chapter_name")
        .count()
    )

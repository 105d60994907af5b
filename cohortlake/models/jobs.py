"""Jobs that train a model, save it to the lake and return its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortlake.genomics.filtering import LOCUS
from cohortlake.medications.log import read_medication_records
from cohortlake.models.clustering import lab_clusters
from cohortlake.models.examples import build_hba1c_examples, build_locus_examples
from cohortlake.models.forecast import CUTOFF, forecast_next
from cohortlake.models.linkage import link_records
from cohortlake.models.scoring import cross_fit
from cohortlake.patients.deliveries import union_patient_records
from cohortlake.sources import Lake, LakeSpec, Sources, SourceSpec


def elevated_hba1c_model(
    spark: SparkSession, source: SourceSpec, lake: LakeSpec = None
) -> DataFrame:
    """Score each patient's risk of an HbA1c above 7.0, to prioritize untested patients."""
    sources = Sources.of(spark, source)
    medications = read_medication_records(
        sources["medication_files"], "patient_id", "medication_name"
    )
    examples = build_hba1c_examples(
        *sources.tables("patients", "lab_results", "diagnoses"), medications
    )
    return cross_fit(
        examples, ["patient_id"], Lake.of(spark, lake).models, "elevated_hba1c"
    )


def variant_significance_model(
    spark: SparkSession, source: SourceSpec, lake: LakeSpec = None
) -> DataFrame:
    """Score each variant's pathogenicity, to rank variants of uncertain significance."""
    examples = build_locus_examples(Sources.of(spark, source)["variants"])
    return cross_fit(
        examples, LOCUS, Lake.of(spark, lake).models, "variant_significance"
    )


def next_hba1c_forecast(
    spark: SparkSession,
    source: SourceSpec,
    lake: LakeSpec = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Forecast each patient's next HbA1c from the results before the cutoff."""
    labs = Sources.of(spark, source)["lab_results"]
    return forecast_next(labs, Lake.of(spark, lake).models, cutoff)


def patient_lab_clusters(
    spark: SparkSession, source: SourceSpec, lake: LakeSpec = None, k: int = 5
) -> DataFrame:
    """Cluster patients by their HbA1c, creatinine, CRP and bilirubin levels."""
    return lab_clusters(
        Sources.of(spark, source)["lab_results"], Lake.of(spark, lake).models, k
    )


def probabilistic_patient_linkage(
    spark: SparkSession,
    source: SourceSpec,
    lake: LakeSpec = None,
    min_chance: float = 0.95,
) -> DataFrame:
    """Link records that belong to the same person across the registry and all site deliveries."""
    table_names = ("patients", "patient_csv_files", "patient_json_files")
    records = union_patient_records(*Sources.of(spark, source).tables(*table_names))
    return link_records(records, Lake.of(spark, lake).models, min_chance=min_chance)

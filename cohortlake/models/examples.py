"""Features and labels for the HbA1c and variant significance classifiers.

An example's features depend only on its own rows, so a saved model can score new data directly.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.cohorts.unified import with_patient_id
from cohortlake.diagnoses.chapters import category
from cohortlake.functions.measures import is_finite
from cohortlake.functions.text import normalize_label, strip
from cohortlake.genomics.filtering import (
    LOCUS,
    is_benign,
    is_pathogenic,
    filter_complete_loci,
)
from cohortlake.labs.results import is_elevated_hba1c, is_hba1c
from cohortlake.medications.log import normalized_drug_name
from cohortlake.models.scoring import categorical_feature
from cohortlake.operators.relational import union_by_name
from cohortlake.patients.demographics import REPORTING_DATE, age, patient_attributes

# Bin values at several resolutions: coarse bins cover rare values, fine bins add detail.
_LAB_BINS_PER_LOG_UNIT = (2, 5, 12)
_FREQUENCY_BINS = (3, 10)
_REGION_BP = (30_000, 8_000)
_HISTORY_BUCKETS = 1 << 17

# Matches HbA1c test names after non-alphanumeric characters are removed.
_ANY_HBA1C = "a1c|glycated|glycosylated"


def build_hba1c_examples(
    patients: DataFrame,
    labs: DataFrame,
    diagnoses: DataFrame,
    medications: DataFrame,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build one example per registered patient, labeled by whether any HbA1c result is elevated.

    Features exclude HbA1c results to avoid label leakage.
    """
    valid_labs = with_patient_id(labs).filter(is_finite("test_value"))
    labels = (
        valid_labs.filter(is_hba1c())
        .groupBy("patient_id")
        .agg(F.max(is_elevated_hba1c().cast("int")).alias("label"))
    )
    log_means = (
        valid_labs.groupBy("patient_id", normalize_label("test_name").alias("test"))
        .agg(F.avg(F.log("test_value")).alias("level"))
        .filter(~F.regexp_replace("test", "[^a-z0-9]", "").rlike(_ANY_HBA1C))
    )
    lab_bins = [
        categorical_feature(f"lab{n}", "test", F.floor(F.col("level") * n))
        for n in _LAB_BINS_PER_LOG_UNIT
    ]
    code = F.upper(strip("icd10_code"))
    feature_sources = [
        (log_means, lab_bins),
        (
            diagnoses,
            [
                categorical_feature("letter", F.substring(code, 1, 1)),
                categorical_feature("category", category(code)),
            ],
        ),
        (medications, [categorical_feature("drug", normalized_drug_name())]),
    ]
    # Hash before collecting to bound each patient's feature set, however many spellings occur.
    hash_bucket = F.pmod(F.xxhash64("col"), _HISTORY_BUCKETS).cast("string")
    history = (
        union_by_name(
            [
                df.select("patient_id", F.explode(F.array(*cols)))
                for df, cols in feature_sources
            ]
        )
        .groupBy("patient_id")
        .agg(
            F.collect_set(F.when(F.col("col").isNotNull(), hash_bucket)).alias(
                "history"
            )
        )
    )
    demographics = F.array(
        categorical_feature("sex", "sex"),
        categorical_feature("age", F.floor(age("born", as_of) / 15)),
    )
    features = F.concat(F.array_compact(demographics), F.coalesce("history", F.array()))
    return (
        patient_attributes(patients)
        .join(history, "patient_id", "left")
        .join(labels, "patient_id", "left")
        .select("patient_id", "label", features.alias("traits"))
    )


def build_locus_examples(variants: DataFrame) -> DataFrame:
    """Build one example per locus, labeled by majority vote of its pathogenic and benign calls.

    Features exclude these classifications to avoid label leakage.
    """
    vote_margin = F.count_if(is_pathogenic()) - F.count_if(is_benign())
    frequency = F.when(
        F.col("allele_frequency").between(0, 1), F.col("allele_frequency")
    )
    loci = (
        filter_complete_loci(variants)
        .groupBy(*LOCUS)
        .agg(
            F.when(vote_margin > 0, 1).when(vote_margin < 0, 0).alias("label"),
            F.min(normalize_label("gene")).alias("gene"),
            F.avg(frequency).alias("frequency"),
            F.avg("read_depth").alias("depth"),
        )
    )
    length_change = F.length("alt_allele") - F.length("ref_allele")
    # A length change that is not a whole number of codons causes a frameshift.
    effect = F.when(length_change == 0, "substitution").when(
        length_change % 3 == 0, "in_frame"
    )
    features = [
        categorical_feature("gene", "gene"),
        categorical_feature("effect", effect.otherwise("frameshift")),
        categorical_feature("depth", F.floor(F.log2("depth"))),
        *[
            categorical_feature(f"frequency{n}", F.floor(F.col("frequency") * n))
            for n in _FREQUENCY_BINS
        ],
        *[
            categorical_feature(
                f"region{n}", "chromosome", F.floor(F.col("start_pos") / n)
            )
            for n in _REGION_BP
        ],
    ]
    return loci.select(
        *LOCUS, "label", F.array_compact(F.array(*features)).alias("traits")
    )

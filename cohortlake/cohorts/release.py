"""De-identify patient histories for release using pseudonyms, relative dates and k-anonymity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.joins import lookup_join, salted_join
from cohortlake.patients.demographics import age, patient_attributes
from cohortlake.scratch import materialize

_QUASI_IDENTIFIERS = ("age_band", "sex", "site")
_AGE_TOP_CODE = 90


def apply_k_anonymity(
    patients: DataFrame, events: DataFrame, min_group_size: int, as_of: date
) -> DataFrame:
    """Return registered patients who have events, with ``is_released`` and ``lost_site`` flags.

    The site is suppressed when fewer than ``min_group_size`` patients share an age band, sex and
    site. Patients whose group is still too small after suppression are withheld.
    """
    age_years = age("born", as_of)
    age_band = F.when(
        age_years >= 0, F.least(age_years - age_years % 10, F.lit(_AGE_TOP_CODE))
    )
    first_event_dates = events.groupBy("patient_id").agg(
        F.min("event_date").alias("first_day")
    )
    banded = materialize(
        patient_attributes(patients)
        .join(first_event_dates, "patient_id")
        .select("patient_id", "first_day", age_band.alias("age_band"), "sex", "site")
    )
    site_suppressed = _flag_small_groups(banded, min_group_size).withColumns(
        {
            "lost_site": F.col("is_rare") & F.col("site").isNotNull(),
            "site": F.when(~F.col("is_rare"), F.col("site")),
        }
    )
    flagged = _flag_small_groups(site_suppressed.drop("is_rare"), min_group_size)
    return flagged.withColumn("is_released", ~F.col("is_rare")).drop("is_rare")


def _flag_small_groups(patients: DataFrame, min_group_size: int) -> DataFrame:
    keyed = patients.withColumn("group", F.to_json(F.struct(*_QUASI_IDENTIFIERS)))
    group_flags = keyed.groupBy("group").agg(
        (F.count("*") < min_group_size).alias("is_rare")
    )
    return lookup_join(keyed, materialize(group_flags), ["group"]).drop("group")


def pseudonymize(events: DataFrame, subjects: DataFrame, secret: str) -> DataFrame:
    """Return released subjects' events with hashed ids and days since their first event."""
    # An admission's detail is its site, which may have been suppressed.
    detail = F.when(F.col("event_type") != "admission", F.col("detail"))
    return salted_join(
        events, subjects.filter("is_released"), ["patient_id"], "inner"
    ).select(
        F.sha2(F.concat(F.lit(f"{secret}:"), "patient_id"), 256).alias("subject_id"),
        *_QUASI_IDENTIFIERS,
        F.datediff("event_date", "first_day").alias("study_day"),
        "event_type",
        detail.alias("detail"),
        "test_value",
        "test_unit",
    )


def count_release_outcomes(subjects: DataFrame) -> DataFrame:
    """Count released patients, those among them with a suppressed site, and withheld patients."""
    is_released = F.col("is_released")
    return subjects.agg(
        F.count_if(is_released).alias("released"),
        F.count_if(is_released & F.col("lost_site")).alias("lost_site"),
        F.count_if(~is_released).alias("withheld"),
    )

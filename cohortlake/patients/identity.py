"""Identity resolution: conflicting records for one ID, and multiple IDs for one person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import explode_rows
from cohortlake.functions.dates import format_date, parse_date
from cohortlake.functions.text import normalize_label, null_if_empty, strip
from cohortlake.operators.components import connected_components
from cohortlake.operators.joins import fan_out_join, salted_join
from cohortlake.operators.relational import distinct_keys
from cohortlake.operators.similarity import find_similar_texts
from cohortlake.patients.demographics import standardize_sex
from cohortlake.scratch import materialize

PLACEHOLDER_BIRTH_DATE = "1900-01-01"
MIN_PHONE_DIGITS = 7
# A phone or email shared by more IDs than this is a placeholder, such as a ward's switchboard.
MAX_CONTACT_HOLDERS = 10


def normalized_email() -> Column:
    """Return the trimmed, lowercased email address, or null if it has no ``@``."""
    return F.when(
        F.col("contact_email").contains("@"), normalize_label("contact_email")
    )


def normalized_phone() -> Column:
    """Return the phone number's digits, or null if there are fewer than ``MIN_PHONE_DIGITS``."""
    digits = F.regexp_replace("contact_phone", "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def normalized_birth_date() -> Column:
    """Return the parsed birth date, or null if it is unparseable or the placeholder."""
    return F.nullif(
        parse_date("date_of_birth"), F.lit(PLACEHOLDER_BIRTH_DATE).cast("date")
    )


def find_field_conflicts(records: DataFrame) -> DataFrame:
    """Find each patient's fields that have multiple distinct normalized values across records."""
    normalized = {
        "date_of_birth": format_date(parse_date("date_of_birth")),
        "sex": standardize_sex("sex"),
        "blood_group": null_if_empty(F.upper(strip("blood_group"))),
    }
    fields = explode_rows(
        {"field": name, "value": value} for name, value in normalized.items()
    )
    return (
        records.select("source", "patient_id", fields)
        .dropna()
        .groupBy("patient_id", "field")
        .agg(
            F.sort_array(F.collect_set("value")).alias("conflicting_values"),
            F.size(F.collect_set("source")).alias("source_count"),
        )
        .filter(F.size("conflicting_values") > 1)
    )


def cluster_by_contact(
    patients: DataFrame, max_holders: int = MAX_CONTACT_HOLDERS
) -> DataFrame:
    """Cluster patient IDs that are transitively linked by a shared phone or email.

    Each ID gets an edge only to the lowest ID sharing the contact, which yields the same connected
    components as linking all pairs.
    """
    contacts = patients.select(
        "patient_id",
        F.explode(F.array(normalized_email(), normalized_phone())).alias("contact"),
    )
    patient_contacts = materialize(distinct_keys(contacts, "contact", "patient_id"))
    shared_contacts = (
        patient_contacts.groupBy("contact")
        .agg(F.min("patient_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders").between(2, max_holders))
    )
    edges = salted_join(patient_contacts, shared_contacts, ["contact"], "inner")
    clusters = connected_components(edges.select("patient_id", "first_holder"))
    return (
        distinct_keys(patients, "patient_id")
        .join(clusters.withColumnRenamed("node", "patient_id"), "patient_id", "left")
        .select(
            "patient_id",
            F.coalesce("component", "patient_id").alias("cluster_id"),
            F.coalesce("component_size", F.lit(1)).alias("cluster_size"),
        )
    )


def find_duplicate_candidates(patients: DataFrame) -> DataFrame:
    """Find all ID pairs with the same birth date and names within an edit distance of two.

    Names are compared once per distinct spelling; only the matches are joined back to IDs.
    """
    full_name = F.concat(
        normalize_label("first_name"), F.lit(" "), normalize_label("last_name")
    )
    normalized = patients.withColumns(
        {"born": normalized_birth_date(), "name": full_name}
    )
    patient_names = materialize(distinct_keys(normalized, "born", "name", "patient_id"))
    name_counts = materialize(patient_names.groupBy("born", "name").count())
    exact_matches = name_counts.filter(F.col("count") > 1).select(
        "born", "name", "name", F.lit(0)
    )
    matches = materialize(
        find_similar_texts(name_counts, ["born"], "name").union(exact_matches)
    )

    def join_patient_ids(pairs: DataFrame, side: str) -> DataFrame:
        ids = patient_names.toDF("born", f"text_{side}", f"id_{side}")
        return fan_out_join([pairs, ids], ["born", f"text_{side}"], "inner")

    return (
        join_patient_ids(materialize(join_patient_ids(matches, "a")), "b")
        .filter(F.col("id_a") != F.col("id_b"))
        .groupBy(
            F.least("id_a", "id_b").alias("patient_id_a"),
            F.greatest("id_a", "id_b").alias("patient_id_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )

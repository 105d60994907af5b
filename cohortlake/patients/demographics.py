"""Patient demographics: age, sex and site."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import ColumnOrName, explode_rows, column, literal_map
from cohortlake.functions.dates import parse_date
from cohortlake.functions.text import normalize_label, or_unknown
from cohortlake.operators.joins import salted_join
from cohortlake.operators.relational import union_by_name

# Default as-of date for computing ages, fixed so that reruns are reproducible.
REPORTING_DATE = date(2026, 4, 28)

# Age groups with inclusive bounds. Infants under one year are not in any group.
AGE_GROUPS = {
    "0-18": (1, 18),
    "19-30": (19, 30),
    "31-45": (31, 45),
    "46-60": (46, 60),
    "60+": (61, 100),
}

# The recognised spellings of each sex, after stripping and lowercasing.
SEX_SPELLINGS = {"M": ("m", "male"), "F": ("f", "female")}

ROW_ORDER = ("row_seq",)


def age(birth_date: ColumnOrName, as_of: date = REPORTING_DATE) -> Column:
    """Return the age in completed 365-day years; negative for a birth date after ``as_of``."""
    days = F.datediff(F.lit(as_of.isoformat()).cast("date"), column(birth_date))
    return F.floor(days / 365).cast("int")


def age_group(years: ColumnOrName) -> Column:
    """Return the age group label, or null if the age is outside every group."""
    years = column(years)
    return F.coalesce(
        *[F.when(years.between(*bounds), name) for name, bounds in AGE_GROUPS.items()]
    )


def standardize_sex(sex: ColumnOrName) -> Column:
    """Map recognised spellings to ``M`` or ``F``, and anything else to null."""
    pairs = [
        (spelling, code)
        for code, spellings in SEX_SPELLINGS.items()
        for spelling in spellings
    ]
    return literal_map(dict(pairs))[normalize_label(sex)]


def _position_if_not_null(col_name: str, order: Sequence[str]) -> Column:
    position = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    return F.when(F.col(col_name).isNotNull(), position)


def _first_sex(order: Sequence[str]) -> Column:
    # Aggregating a boolean rather than a string keeps this a hash aggregate.
    is_male = F.min_by(F.col("sex") == "M", _position_if_not_null("sex", order))
    return F.when(is_male, "M").when(~is_male, "F")


def patient_attributes(
    patients: DataFrame, order: Sequence[str] = ROW_ORDER
) -> DataFrame:
    """Return the first valid ``sex`` and ``born`` and last non-null ``site`` per ``patient_id``."""
    return (
        patients.filter(F.col("patient_id").isNotNull())
        .withColumns(
            {"sex": standardize_sex("sex"), "born": parse_date("date_of_birth")}
        )
        .groupBy("patient_id")
        .agg(
            _first_sex(order).alias("sex"),
            F.min_by("born", _position_if_not_null("born", order)).alias("born"),
            F.max_by("site", _position_if_not_null("site", order)).alias("site"),
        )
    )


def reconcile_sex(patients: DataFrame, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Set ``sex`` to the patient's first recognised value, keeping the original as ``raw_sex``."""
    sex_by_patient = (
        patients.withColumn("sex", standardize_sex("sex"))
        .groupBy("patient_id")
        .agg(_first_sex(order).alias("sex"))
    )
    return salted_join(
        patients.withColumnRenamed("sex", "raw_sex"), sex_by_patient, ["patient_id"]
    )


def age_counts(patients: DataFrame, as_of: date = REPORTING_DATE) -> DataFrame:
    """Count rows per age group, including empty groups. Unmatched rows get a null category."""
    group = F.col("group")
    counts = [
        {"category": name, "count": F.count_if(group.eqNullSafe(name))}
        for name in [*AGE_GROUPS, None]
    ]
    return (
        patients.select(age(parse_date("date_of_birth"), as_of).alias("age"))
        .select(age_group("age").alias("group"))
        .select(explode_rows(counts))
        .filter(F.col("category").isNotNull() | (F.col("count") > 0))
    )


def sex_counts(patients: DataFrame, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Count rows per reconciled sex, pre-aggregating by patient to avoid a join."""
    reconciled_sex = F.when(F.col("patient_id").isNotNull(), _first_sex(order))
    return (
        patients.withColumn("sex", standardize_sex("sex"))
        .groupBy("patient_id")
        .agg(or_unknown(reconciled_sex).alias("category"), F.count("*").alias("count"))
        .groupBy("category")
        .agg(F.sum("count").alias("count"))
    )


def site_counts(patients: DataFrame) -> DataFrame:
    """Count rows per raw site value."""
    return patients.groupBy(or_unknown("site").alias("category")).count()


def summarize(
    patients: DataFrame, as_of: date = REPORTING_DATE, order: Sequence[str] = ROW_ORDER
) -> DataFrame:
    """Count rows (not distinct patients) by age group, sex and site: ``category, count, type``."""
    counts_by_type = {
        "age_group": age_counts(patients, as_of),
        "gender": sex_counts(patients, order),
        "site": site_counts(patients),
    }
    return union_by_name(
        [
            counts.withColumn("type", F.lit(name))
            for name, counts in counts_by_type.items()
        ]
    )

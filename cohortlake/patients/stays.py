"""Hospital stay metrics: length of stay, readmissions and lab results per stay."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.columns import explode_rows
from cohortlake.functions.dates import parse_date
from cohortlake.functions.text import or_unknown
from cohortlake.labs.results import is_critical, with_limits
from cohortlake.operators.joins import fan_out_join
from cohortlake.operators.ordered import asof_join
from cohortlake.operators.periods import count_open_periods
from cohortlake.operators.quantiles import MEDIAN, describe
from cohortlake.scratch import materialize

STAY = ("patient_id", "admitted", "discharged")


def _recorded_stays(patients: DataFrame) -> DataFrame:
    dates = {
        "admitted": parse_date("admission_dt"),
        "discharged": parse_date("discharge_dt"),
    }
    has_valid_dates = F.col("admitted") <= F.coalesce("discharged", "admitted")
    return (
        patients.withColumns(dates)
        .filter(F.col("patient_id").isNotNull() & has_valid_dates)
        .groupBy(*STAY)
        .agg(or_unknown(F.min_by("site", "row_seq")).alias("site"))
    )


def closed_stays(patients: DataFrame) -> DataFrame:
    """Return distinct stays with both dates valid and in order, using each one's first-row site."""
    return _recorded_stays(patients).dropna(subset="discharged")


def all_stays(patients: DataFrame) -> DataFrame:
    """Return closed stays plus admissions for which no row has a parseable discharge date."""
    latest_discharge = F.max("discharged").over(
        Window.partitionBy("patient_id", "admitted")
    )
    stays = _recorded_stays(patients).withColumn("ended", latest_discharge)
    return stays.filter("discharged IS NOT NULL OR ended IS NULL").drop("ended")


def compute_site_outcomes(stays: DataFrame, within_days: int = 30) -> DataFrame:
    """Compute length of stay and readmission rate per site, counting readmissions to any site."""
    stays = materialize(stays)
    admissions = stays.select("patient_id", F.col("admitted").alias("day"))
    with_next_admission = asof_join(
        stays,
        admissions,
        ["patient_id"],
        "discharged",
        "day",
        forward=True,
        strict=True,
    )
    is_readmitted = F.datediff("match.day", "discharged") <= within_days
    readmissions = with_next_admission.groupBy("site").agg(
        F.count_if(is_readmitted).alias("readmitted_count")
    )
    stay_stats = describe(stays, ["site"], F.datediff("discharged", "admitted"), MEDIAN)
    return stay_stats.join(readmissions, "site").select(
        "site",
        F.col("value_count").alias("stay_count"),
        F.col("mean").alias("mean_nights"),
        F.col("median").alias("median_nights"),
        "readmitted_count",
        (F.col("readmitted_count") / F.col("value_count")).alias("readmission_rate"),
    )


def compute_midnight_census(stays: DataFrame, as_of: date) -> DataFrame:
    """Count daily admissions, discharges and occupied beds for each site.

    Days run from the site's first admission through ``as_of``. Occupancy is measured at the end of
    the day. A stay without a discharge date is treated as ongoing.
    """
    last_day = F.lit(as_of.isoformat()).cast("date")
    end_date = F.coalesce("discharged", last_day + 1)
    changes = count_open_periods(stays, ["site"], F.col("admitted"), end_date)
    valid_until = F.lead("day").over(Window.partitionBy("site").orderBy("day")) - 1

    def keep_on_first_day(col_name: str) -> Column:
        return F.when(F.col("pos") == 0, F.col(col_name)).otherwise(0)

    return (
        changes.filter(F.col("day") <= last_day)
        .withColumn("until", F.coalesce(valid_until, last_day))
        .select(
            "*", F.posexplode(F.array_repeat(F.lit(0), F.datediff("until", "day") + 1))
        )
        .select(
            "site",
            F.date_add("day", F.col("pos")).alias("day"),
            keep_on_first_day("opened").alias("admissions"),
            keep_on_first_day("closed").alias("discharges"),
            F.col("open").alias("occupied_beds"),
        )
    )


def count_labs_per_stay(
    stays: DataFrame, labs: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Count the results, distinct tests and critical results collected during each stay.

    Daily running totals per patient and test are as-of joined to both ends of each stay and
    subtracted, so the cost per stay is independent of its length and number of results.
    """
    series_keys = ["patient_id", "test"]
    # Prefix test names so that the empty string can serve as the sentinel for a null name.
    test_key = F.coalesce(F.concat(F.lit("="), "test_name"), F.lit(""))
    running_window = Window.partitionBy(*series_keys).orderBy(F.asc_nulls_last("day"))
    running_totals = materialize(
        with_limits(labs, ranges, "left")
        .groupBy("patient_ref", test_key, parse_date("collection_date"))
        .agg(F.count("*"), F.count_if(is_critical()))
        .toDF(*series_keys, "day", "results", "critical")
        .withColumns(
            {name: F.sum(name).over(running_window) for name in ("results", "critical")}
        )
    ).dropna()

    stay_periods = materialize(stays.select(*STAY))
    series_bounds = running_totals.groupBy(*series_keys).agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    endpoints = [
        {"at": F.col("admitted") - 1, "sign": -1},
        {"at": F.col("discharged"), "sign": 1},
    ]
    stay_endpoints = materialize(
        fan_out_join([stay_periods, series_bounds], ["patient_id"], "inner")
        .filter("first <= discharged AND admitted <= last")
        .select(*STAY, "test", explode_rows(endpoints))
    )
    counts = (
        asof_join(stay_endpoints, running_totals, series_keys, "at", "day")
        .groupBy(*STAY, "test")
        .agg(
            *[
                F.expr(f"sum(sign * match.{name}) AS {name}")
                for name in ("results", "critical")
            ]
        )
        .groupBy(*STAY)
        .agg(
            F.sum("results").alias("lab_count"),
            F.count_if((F.col("results") > 0) & (F.col("test") != "")).alias(
                "test_count"
            ),
            F.sum("critical").alias("critical_count"),
        )
    )
    return stay_periods.join(counts, list(STAY), "left").fillna(0)

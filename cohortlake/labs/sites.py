"""Compare each site's distribution of a test with that of all other sites.

The comparison group is never materialized per site. Values are ranked once within each site and
once across all sites; subtracting gives the ranks among the other sites. The cost is linear in
the number of distinct values, regardless of the number of sites.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.measures import is_finite
from cohortlake.functions.text import or_unknown
from cohortlake.operators.joins import lookup_join, salted_join
from cohortlake.operators.ordered import asof_join, running_sum, with_running_aggregates
from cohortlake.scratch import materialize

_SITE_KEY = ["test_name", "site"]


def compare_sites(results: DataFrame) -> DataFrame:
    """Compute site-vs-rest counts, exact medians and Kolmogorov-Smirnov distances per test.

    ``results`` has ``test_name``, ``site`` and ``value``. Only finite values are used, rounded
    to six decimal places.
    """
    counts = materialize(
        results.filter(is_finite("value"))
        .groupBy(
            "test_name",
            or_unknown("site").alias("site"),
            F.round("value", 6).alias("value"),
        )
        .count()
    )
    pooled = counts.groupBy("test_name", "value").agg(F.sum("count").alias("count"))
    pooled = materialize(_with_cumulative_counts(materialize(pooled), ["test_name"]))
    overall_counts = pooled.withColumnsRenamed(
        {c: f"all_{c}" for c in ("count", "below", "total")}
    )
    cumulative_counts = salted_join(
        _with_cumulative_counts(counts, _SITE_KEY),
        overall_counts,
        ["test_name", "value"],
        "inner",
    )

    site_below = F.col("below")
    site_count = F.col("count")
    site_total = F.col("total")
    other_total = F.col("all_total") - site_total
    other_below = F.col("all_below") - site_below
    other_at_or_below = other_below + F.col("all_count") - site_count
    # A site's empirical CDF is flat between its values, so the largest gap is at one of its steps.
    cdf_differences = [
        F.abs(site_rank / site_total - F.try_divide(other_rank, other_total))
        for site_rank, other_rank in (
            (site_below, other_below),
            (site_below + site_count, other_at_or_below),
        )
    ]
    median_low, median_high = (
        F.max(F.when(site_below <= rank, F.col("value")))
        for rank in _median_ranks(site_total)
    )
    # Convert the other sites' median ranks to pooled ranks by adding this site's count below them.
    other_median_ranks = [
        F.max(rank) + F.sum(F.when(other_at_or_below <= rank, site_count).otherwise(0))
        for rank in _median_ranks(other_total)
    ]
    summary = cumulative_counts.groupBy(*_SITE_KEY).agg(
        F.max(site_total).alias("result_count"),
        F.max(other_total).alias("other_count"),
        (median_low / 2 + median_high / 2).alias("site_median"),
        F.max(F.greatest(*cdf_differences)).alias("ks_distance"),
        F.array(*other_median_ranks).alias("rank"),
    )
    target_ranks = materialize(summary.withColumn("rank", F.explode("rank")))
    matched = asof_join(
        target_ranks, pooled.drop("count", "total"), ["test_name"], "rank", "below"
    )
    return matched.groupBy(
        *_SITE_KEY, "result_count", "other_count", "site_median"
    ).agg(
        F.sum(F.when(F.col("other_count") > 0, F.col("match.value") / 2)).alias(
            "other_median"
        ),
        F.max("ks_distance").alias("ks_distance"),
    )


def _with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the count of results ``below`` each value in its group, and the group's ``total``."""
    ranked = with_running_aggregates(
        counts, keys, ["value"], {"below": running_sum("count")}
    )
    totals = materialize(counts.groupBy(*keys).agg(F.sum("count").alias("total")))
    return lookup_join(ranked.fillna({"below": 0}), totals, keys, "inner")


def _median_ranks(total: Column) -> list[Column]:
    """Return the two zero-based middle ranks, which are equal if the total is odd."""
    return [F.shiftright(total - 1, 1), F.shiftright(total, 1)]

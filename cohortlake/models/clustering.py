"""Cluster patients by their lab values."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import explode_rows
from cohortlake.functions.measures import is_finite
from cohortlake.labs.results import PANEL_TESTS, filter_tests
from cohortlake.scratch import materialize
from cohortlake.sources import Zone


def mean_log_lab_values(
    labs: DataFrame, tests: Sequence[str] = PANEL_TESTS
) -> DataFrame:
    """Return the mean log value of each test as ``log_<test>``, per patient with all the tests."""
    log_value = F.log("test_value")
    means = [
        F.avg(F.when(F.col("test_name") == t, log_value)).alias(f"log_{t}")
        for t in tests
    ]
    valid_labs = filter_tests(labs, tests).filter(
        is_finite("test_value") & (F.col("test_value") > 0)
    )
    return valid_labs.groupBy("patient_ref").agg(*means).dropna()


def lab_clusters(
    labs: DataFrame,
    zone: Zone,
    k: int = 5,
    tests: Sequence[str] = PANEL_TESTS,
    seed: int = 0,
) -> DataFrame:
    """Run k-means on standardized log values; return each patient's geometric means and cluster.

    The scaler and centroids are saved as one pipeline that takes the output of
    :func:`mean_log_lab_values`. With fewer than two distinct points, every patient is assigned to
    cluster 0 and the quality report records the fallback.
    """
    log_means = materialize(mean_log_lab_values(labs, tests))
    # Cap k at the number of distinct points.
    k = len(log_means.drop("patient_ref").distinct().take(k))
    if k > 1:
        stages = [
            VectorAssembler(
                inputCols=[f"log_{test}" for test in tests], outputCol="logs"
            ),
            StandardScaler(inputCol="logs", outputCol="features", withMean=True),
            KMeans(k=k, predictionCol="cluster", seed=seed, maxIter=40, tol=0.01),
        ]
    else:
        stages = [SQLTransformer(statement="SELECT *, 0 AS cluster FROM __THIS__")]
    model = Pipeline(stages=stages).fit(log_means)
    model.write().overwrite().save(zone.path("lab_clusters"))
    metrics = explode_rows([{"clusters": k, "fallback": k < 2}])
    zone.write_report(
        "lab_clusters_quality", labs.sparkSession.range(1).select(metrics)
    )
    geometric_means = [F.exp(f"log_{test}").alias(test) for test in tests]
    return model.transform(log_means).select("patient_ref", *geometric_means, "cluster")

"""Out-of-fold scoring with logistic regression, to avoid label leakage."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import ColumnOrName, explode_rows, column
from cohortlake.operators.relational import union_by_name
from cohortlake.scratch import materialize
from cohortlake.session import run_concurrently
from cohortlake.sources import Zone

NUM_FOLDS = 3
MIN_EXAMPLES_PER_LABEL = 20

_NUM_FEATURES = 1 << 14
# L2 penalty, divided by the training set size so that regularization weakens as the data grows.
_PENALTY = 8.0


def categorical_feature(name: str, *values: ColumnOrName) -> Column:
    """Build a categorical feature such as ``drug:metformin``, or null if any value is null."""
    parts = [
        part for value in values for part in (F.lit(":"), column(value).cast("string"))
    ]
    return F.concat(F.lit(name), *parts)


def _with_features(examples: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(examples)


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, to examples with a ``traits`` column."""
    probability = vector_to_array(F.col("probability"))[1].alias("score")
    return model.transform(_with_features(examples)).select(
        *examples.columns, probability
    )


def _train(labelled: DataFrame, path: str) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        regParam=_PENALTY / labelled.count(),
        standardization=False,
        family="binomial",
        maxIter=20,
    )
    estimator.fit(_with_features(labelled)).write().overwrite().save(path)
    # Reload the model to drop its training summary, which holds a reference to this session.
    return LogisticRegressionModel.load(path)


def cross_fit(
    examples: DataFrame, keys: Sequence[str], zone: Zone, name: str
) -> DataFrame:
    """Predict ``label`` (1, 0 or null) from ``traits``; return the keys, label and held-out score.

    Examples are assigned to folds by key hash, and each fold is scored by a logistic regression
    trained on the others. A model trained on all folds is saved as ``name`` for new examples,
    along with a report of held-out metrics. If either class has too few examples, the models are
    trained on placeholder data, every score is 0.5, and the report sets ``fallback``.
    """
    spark = examples.sparkSession
    examples = materialize(
        examples.withColumn("fold", F.pmod(F.xxhash64(*keys), NUM_FOLDS))
    )
    labelled, fold = examples.dropna(subset="label"), F.col("fold")
    positives, negatives = labelled.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()

    use_fallback = min(positives, negatives) < MIN_EXAMPLES_PER_LABEL
    if use_fallback:
        empty_traits = F.array().cast("array<string>")
        labelled = (
            spark.range(2)
            .select("id", empty_traits, F.lit(NUM_FOLDS))
            .toDF("label", "traits", "fold")
        )

    def score_fold(fold_id: int) -> DataFrame:
        model = _train(
            labelled.filter(fold != fold_id),
            zone.path(f"{name}_folds/without_{fold_id}"),
        )
        return score(model, examples.filter(fold == fold_id)).select(
            *keys, "label", "score"
        )

    _, *fold_scores = run_concurrently(
        spark,
        partial(_train, labelled, zone.path(name)),
        *[partial(score_fold, fold_id) for fold_id in range(NUM_FOLDS)],
    )
    scored = zone.write(f"{name}_scores", union_by_name(fold_scores))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    metrics = {
        "positives": positives,
        "negatives": negatives,
        "held_out_auc": (
            None if use_fallback else evaluator.evaluate(scored.dropna(subset="label"))
        ),
        "fallback": use_fallback,
    }
    zone.write_report(f"{name}_quality", spark.range(1).select(explode_rows([metrics])))
    return scored

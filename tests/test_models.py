"""Tests for model quality on held-out data and for data leakage."""

import random
from collections import Counter
from datetime import date, timedelta
from functools import partial
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from cohortlake.functions.dates import parse_date
from cohortlake.medications.log import read_medication_records
from cohortlake.models import jobs, linkage
from cohortlake.models.examples import build_hba1c_examples, build_locus_examples
from cohortlake.models.forecast import CUTOFF, forecast_next
from cohortlake.models.scoring import cross_fit, score
from cohortlake.patients.deliveries import union_patient_records
from cohortlake.plans.catalog import all_jobs
from cohortlake.session import run_concurrently
from cohortlake.sources import Lake, Sources
from tests.compare import assert_rows, read_json_parts, to_records, to_rows
from tests.tables import table


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path)


def area_under_curve(scored_df):
    rows = to_records(scored_df)
    assert all(0 <= row["score"] <= 1 for row in rows)
    positives, negatives = (
        np.array([r["score"] for r in rows if r["label"] == label]) for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_hba1c_model_ranks_held_out_patients(spark, medium_dir, lake):
    auc = area_under_curve(jobs.elevated_hba1c_model(spark, medium_dir, lake))
    [metrics] = read_json_parts(lake.models.path("elevated_hba1c_quality.json"))
    assert auc >= 0.72 and metrics["held_out_auc"] == pytest.approx(auc, abs=0.01)


def test_variant_model_ranks_held_out_loci_and_scores_unseen_loci(
    spark, medium_dir, small_dir, lake
):
    assert (
        area_under_curve(jobs.variant_significance_model(spark, medium_dir, lake))
        >= 0.70
    )
    saved_model = LogisticRegressionModel.load(lake.models.path("variant_significance"))
    new_loci = build_locus_examples(Sources.of(spark, small_dir)["variants"])
    assert area_under_curve(score(saved_model, new_loci)) > 0.6


def test_cross_fit_scores_examples_out_of_fold(spark, lake):
    rng = random.Random(0)
    rows = [(n, rng.randrange(2), [f"only:{n}"]) for n in range(1000)]
    examples = table(spark, "id int, label int, traits array<string>", rows)
    assert area_under_curve(cross_fit(examples, ["id"], lake.models, "noise")) < 0.56


def test_example_score_does_not_depend_on_its_own_label(spark, lake):
    other_rows = [(n, int(n % 5 < n % 3), [f"group:{n % 3}"]) for n in range(1, 300)]

    def score_with_label(label):
        rows = [(0, label, ["group:1"]), *other_rows]
        examples = table(spark, "id int, label int, traits array<string>", rows)
        return (
            cross_fit(examples, ["id"], lake.models, "groups")
            .filter("id = 0")
            .first()
            .score
        )

    assert score_with_label(1) == pytest.approx(score_with_label(None), abs=1e-9)


def test_features_have_no_label_leakage(spark, small_dir):
    def select_features(examples):
        return examples.drop("label").withColumn("traits", F.sort_array("traits"))

    sources = Sources.of(spark, small_dir)
    patients, labs, diagnoses = sources.tables("patients", "lab_results", "diagnoses")
    medications = read_medication_records(
        sources["medication_files"], "patient_id", "medication_name"
    )
    non_hba1c_labs = labs.filter(~F.lower("test_name").contains("hba1c"))
    assert_rows(
        select_features(build_hba1c_examples(patients, labs, diagnoses, medications)),
        select_features(
            build_hba1c_examples(patients, non_hba1c_labs, diagnoses, medications)
        ),
    )
    relabelled = sources["variants"].withColumn(
        "clinical_significance", F.lit("Benign")
    )
    assert_rows(
        select_features(build_locus_examples(sources["variants"])),
        select_features(build_locus_examples(relabelled)),
    )


def test_forecast_is_accurate_without_lookahead_bias(spark, medium_dir, lake):
    forecasts = jobs.next_hba1c_forecast(spark, medium_dir, lake)
    latest, actual, forecast = np.array(
        [row[1:] for row in to_rows(forecasts.dropna())]
    ).T
    assert len(actual) >= 300
    assert np.linalg.norm(forecast - actual) <= 1.2 * np.linalg.norm(latest - actual)

    labs = Sources.of(spark, medium_dir)["lab_results"]
    pre_cutoff_labs = labs.filter(parse_date("collection_date") < CUTOFF.isoformat())
    assert_rows(
        forecast_next(pre_cutoff_labs, lake.models).drop("actual"),
        forecasts.drop("actual"),
    )


def test_fallback_overwrites_saved_models(spark, medium_dir, empty_dir, lake):
    names = ("next_hba1c", "lab_clusters", "variant_significance")
    model_jobs = (
        jobs.next_hba1c_forecast,
        jobs.patient_lab_clusters,
        jobs.variant_significance_model,
    )
    for folder, fallback in ((medium_dir, False), (empty_dir, True)):
        run_concurrently(
            spark, *[partial(job, spark, folder, lake) for job in model_jobs]
        )
        reports = [
            read_json_parts(lake.models.path(f"{name}_quality.json")) for name in names
        ]
        assert [report["fallback"] for [report] in reports] == [fallback] * 3
    assert [
        len(PipelineModel.load(lake.models.path(name)).stages) for name in names[:2]
    ] == [1, 1]
    assert not LogisticRegressionModel.load(
        lake.models.path(names[2])
    ).coefficients.numNonzeros()


def test_lab_clusters_have_low_within_cluster_variance(spark, medium_dir, lake):
    rows = to_rows(jobs.patient_lab_clusters(spark, medium_dir, lake))
    log_values = np.log([row[1:5] for row in rows])
    clusters = np.array([row[5] for row in rows])
    points = (log_values - log_values.mean(axis=0)) / log_values.std(axis=0)
    centroids = np.array([points[clusters == n].mean(axis=0) for n in range(5)])
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.6 * (points**2).sum()
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == clusters).mean() >= 0.95


def test_count_pairs_per_pattern_matches_brute_force(spark):
    rng = random.Random(0)
    rows = [
        tuple(rng.choice(["x", "y", "z", None]) for _ in range(3)) for _ in range(60)
    ]
    expected = Counter(
        sum(
            (a is not None and a == b) << i for i, (a, b) in enumerate(zip(left, right))
        )
        for left, right in combinations(rows, 2)
    )
    actual = linkage.count_pairs_per_pattern(
        table(spark, "a string, b string, c string", rows), "abc"
    )
    assert list(actual) == [expected[pattern] for pattern in range(8)]


def count_pairs_sharing_keys(rows, *keys):
    group_sizes = Counter(tuple(row[key] for key in keys) for row in rows)
    return sum(n * (n - 1) for n in group_sizes.values())


def test_linkage_has_high_recall_without_patient_ids(spark, medium_dir, lake):
    names = ("patients", "patient_csv_files", "patient_json_files")
    records = union_patient_records(*Sources.of(spark, medium_dir).tables(*names))
    fields = [name for name in linkage.FIELDS if name != "id"]
    linked = to_records(linkage.link_records(records, lake.models, fields))
    assert len(linked) == records.count()
    rows_with_id = [row for row in linked if row["patient_id"]]
    true_positives = count_pairs_sharing_keys(rows_with_id, "patient_id", "person_id")
    assert true_positives >= 0.95 * count_pairs_sharing_keys(rows_with_id, "patient_id")


def test_linkage_has_high_precision_and_recall_against_ground_truth(spark, lake):
    # Synthetic people, identified by file_no, with some incorrect, missing and placeholder values.
    rng = random.Random(0)

    def generate_identity():
        number = rng.randrange(10**9)
        birth_date = date(1940, 1, 1) + timedelta(rng.randrange(25_000))
        names = (f"given{rng.randrange(50)}", f"family{rng.randrange(200)}")
        return (
            f"P{number}",
            *names,
            birth_date.isoformat(),
            f"{number:09d}",
            f"{number}@x.example",
        )

    rows = []
    for person in range(1000):
        true_values, placeholders = generate_identity(), (
            None,
            None,
            None,
            "1900-01-01",
            "0000000",
            "none@x.example",
        )
        for record_no in range(rng.randint(1, 4)):
            values = [
                rng.choices(v, [88, 6, 6])[0]
                for v in zip(true_values, generate_identity(), placeholders)
            ]
            rows.append(("csv", person, record_no, *values))
    rows += [("csv", -person, 0, *placeholders) for person in range(1, 200)]
    fields = "patient_id first_name last_name date_of_birth contact_phone contact_email".split()
    schema = "source string, file_no int, record_no int" + "".join(
        f", {f} string" for f in fields
    )

    linked = to_records(linkage.link_records(table(spark, schema, rows), lake.models))
    true_positives = count_pairs_sharing_keys(linked, "file_no", "person_id")
    assert true_positives >= 0.98 * count_pairs_sharing_keys(linked, "person_id")
    assert true_positives >= 0.98 * count_pairs_sharing_keys(linked, "file_no")


@pytest.mark.parametrize("folder", ["empty_dir", "awkward_dir"])
def test_predictions_are_non_null_with_insufficient_training_data(
    spark, request, folder
):
    model_jobs = [job for job in all_jobs().values() if job.__module__ == jobs.__name__]
    runs = [partial(job, spark, request.getfixturevalue(folder)) for job in model_jobs]
    for job, result in zip(model_jobs, run_concurrently(spark, *runs), strict=True):
        assert all(row[-1] is not None for row in to_rows(result)), job.__name__

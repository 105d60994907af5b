import random
from collections import Counter
from itertools import permutations

import pytest

from cohortlake.llm import jobs, sql
from cohortlake.llm.filter_audit import (
    TEXT_FILTERS,
    audit_filters,
    evaluate_text_filters,
    rank_interval,
)
from tests.compare import assert_rows
from tests.llm.corpora import assert_matches_sql, documents, edge_case_rows, split_words


def brute_force(rows, names):
    """Apply the filters in every order to rows of (group, failed filters, *flags)."""
    for group in {row[0] for row in rows}:
        group_rows, steps, total_removed = (
            [row[1:] for row in rows if row[0] == group],
            [],
            Counter(),
        )
        for order in permutations(names):
            remaining = group_rows
            for step, name in enumerate(order, start=1):
                removed = [flags for failed, *flags in remaining if name in failed]
                remaining = [row for row in remaining if name not in row[0]]
                failing = [failed for failed, *_ in group_rows if name in failed]
                removed_earlier = sum(
                    bool(failed & set(order[: step - 1])) for failed in failing
                )
                flag_counts = [
                    sum(bool(flags[n]) for flags in removed)
                    for n in range(len(group_rows[0]) - 1)
                ]
                counts = [
                    len(remaining),
                    len(removed),
                    removed_earlier,
                    failing.count({name}),
                    *flag_counts,
                ]
                steps.append(("".join(order), step, counts, name))
                total_removed[name] += len(removed)
        for order, step, counts, name in steps:
            yield group, order, step, *counts, total_removed[name], name


def failed_filters(doc_id, text, rows):
    text, words = text or "", split_words(text)
    same_text_ids = [
        n for n, other in rows if (other or "") == text and None not in (n, doc_id)
    ]
    failure_flags = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= char <= "Z" for char in text) > 5 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": any(n < doc_id for n in same_text_ids),
    }
    return {name for name, fails in failure_flags.items() if fails}


def test_permutation_prefix_maps_to_contiguous_ranks():
    orders = list(permutations(range(5)))
    for prefix in {order[:length] for order in orders for length in range(6)}:
        ranks = [
            rank for rank, order in enumerate(orders) if order[: len(prefix)] == prefix
        ]
        assert list(rank_interval(prefix, 5)) == ranks


@pytest.mark.parametrize("names", ["A", "ZYX", "ABCDE"])
def test_audit_matches_brute_force_for_every_failure_mask(spark, names):
    rng = random.Random(0)
    flag_values = [True, True, False, None]
    rows = [
        (
            rng.choice(["big", "big", "", None]),
            *rng.choices(flag_values, k=len(names) + 1),
        )
        for _ in range(400)
    ]
    rows.append(("clean", *[False] * len(names), True))
    schema = ", ".join(
        ["mask string", *(f"{name} boolean" for name in [*names, "rank"])]
    )
    df = spark.createDataFrame(rows, schema)
    result = audit_filters(df, dict(zip(names, names)), "mask", {"total": "rank"})
    evaluated = [
        (row[0], {n for n, fails in zip(names, row[1:]) if fails}, row[-1])
        for row in rows
    ]
    assert_rows(result, brute_force(evaluated, names))


def test_text_exactly_at_threshold_passes(spark):
    def make_text(n_distinct, n_words):
        return " ".join(f"w{n % n_distinct}" for n in range(n_words))

    cases = {
        make_text(50, 50): "",
        make_text(49, 49): "A",
        make_text(65, 100): "",
        make_text(64, 100): "B",
        "A" + "😀É" * 9 + "é": "A",
        "A" + "😀É" * 9: "AC",
        "word Word wOrd" + "." * 40: "A",
        "a|b": "AD",
    }
    result = evaluate_text_filters(
        documents(spark, list(enumerate(cases))), carry=["a.b"]
    )
    expected_flags = [
        [name in failed for name in TEXT_FILTERS] for failed in cases.values()
    ]
    assert_rows(result, [(n, "a.b", *row) for n, row in enumerate(expected_flags)])


@pytest.mark.parametrize("is_empty", [False, True])
def test_job_matches_brute_force_with_edge_cases_and_many_duplicates(
    cramped, tmp_path, is_empty
):
    rows = (
        [] if is_empty else edge_case_rows() + [(n, "SAME & same") for n in range(40)]
    )
    source = "CASE doc_id % 3 WHEN 0 THEN 'a' WHEN 1 THEN '' END AS source"
    documents(cramped, rows).selectExpr("*", source).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [
        (0, 1, 0),
        (0, 1, 1),
        (1, None, 1),
        (2, 0, None),
        (None, 1, 1),
        (9100, 1, 0),
    ]
    labels_df = cramped.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.selectExpr("*", "1 AS source").write.parquet(f"{tmp_path}/labels.parquet")
    evaluated = [
        ("a" if n is not None and n % 3 == 0 else "", failed_filters(n, text, rows))
        + (n in (0, 9100), n in (0, 1))
        for n, text in rows
    ]
    assert_rows(
        jobs.filter_interactions(cramped, tmp_path), brute_force(evaluated, "ABCDE")
    )


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="1 to 7 filters"):
        audit_filters(spark.range(1), dict.fromkeys("ABCDEFGH", "id"), "id")


def test_job_matches_reference_sql(spark, medium_dir):
    result = jobs.filter_interactions(spark, medium_dir)
    assert_matches_sql(result, medium_dir, sql.FILTER_INTERACTIONS)
    assert [dtype for _, dtype in result.dtypes[2:-1]] == ["int"] + ["bigint"] * 7

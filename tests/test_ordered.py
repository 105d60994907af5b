import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlake.operators.ordered import (
    asof_join,
    with_row_number,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from cohortlake.operators.quantiles import QUARTILES, describe
from tests.compare import assert_rows
from tests.tables import table

SKEWED_KEYS = ["hot"] * 20 + ["warm"] * 6 + list("abcdefgh")


def test_running_aggregates_match_brute_force(any_session):
    rng = random.Random(0)
    values = [None] * 9 + list(range(-4, 5))
    rows = [
        (rng.choice(SKEWED_KEYS + [None] * 6), n, rng.choice(values))
        for n in range(150)
    ]
    expected = []
    for key, timestamp, value in rows:
        preceding = [
            v for k, t, v in rows if k == key and t > timestamp and v is not None
        ]
        stats = (
            (sum(preceding), max(preceding), min(preceding))
            if preceding
            else (None,) * 3
        )
        expected.append((key, timestamp, value, *stats))
    aggregates = {
        "sum": running_sum("v"),
        "max": running_max("v"),
        "min": running_min("v"),
    }
    df = table(any_session, "key string, at int, v int", rows)
    assert_rows(
        with_running_aggregates(df, ["key"], [F.desc("at")], aggregates), expected
    )


def test_duplicate_rows_get_consecutive_row_numbers(cramped):
    duplicates_df = table(cramped, "key string, at int", [("hot", 1)] * 100)
    numbered_df = with_row_number(duplicates_df, ["key"], ["at"], "no").select("no")
    assert_rows(numbered_df, [(n,) for n in range(1, 101)])


def test_row_numbers_are_global_without_partition_keys(cramped):
    numbered_df = with_row_number(
        table(cramped, "at int", range(200, 0, -2)), [], ["at"], "no"
    )
    assert_rows(numbered_df, [(2 * n, n) for n in range(1, 101)])


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_brute_force(cramped, forward, strict):
    rng = random.Random(1)
    probes = [(rng.choice(SKEWED_KEYS), rng.randrange(9)) for _ in range(60)]
    events = [(rng.choice(SKEWED_KEYS), rng.randrange(9), n) for n in range(60)]

    def find_nearest_event(key, timestamp):
        candidates = [
            (t, n)
            for k, t, n in events
            if k == key and (t >= timestamp if forward else t <= timestamp)
        ]
        candidates = [(t, n) for t, n in candidates if not (strict and t == timestamp)]
        return (min if forward else max)(candidates, default=(None, None))

    joined = asof_join(
        table(cramped, "key string, at int", probes),
        table(cramped, "key string, t int, n int", events),
        ["key"],
        "at",
        "t",
        forward=forward,
        strict=strict,
    )
    expected = [
        (key, timestamp, *find_nearest_event(key, timestamp))
        for key, timestamp in probes
    ]
    assert_rows(joined.select("key", "at", "match.*"), expected)


def test_describe_matches_numpy(any_session):
    rng = random.Random(2)
    groups = {
        "distinct": [rng.gauss(1e6, 1) for _ in range(201)],
        "repeating": [float(rng.randrange(4)) for _ in range(100)],
        "pair": [1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    expected = [
        (key, len(v), np.mean(v), np.std(v, ddof=1), *np.quantile(v, [0.25, 0.5, 0.75]))
        for key, v in groups.items()
    ]
    df = table(any_session, "key string, value double", rows)
    assert_rows(describe(df, ["key"], "value", QUARTILES), expected)


def test_describe_ignores_missing_values_and_keys(spark):
    rows = [("a", v) for v in (1, 2, 3, 10, None)] + [
        ("one", 5),
        ("none", math.nan),
        (None, 1),
    ]
    expected = [
        ("a", 4, 4.0, math.sqrt(50 / 3), 1.75, 2.5, 4.75),
        ("one", 1, 5.0, None, 5.0, 5.0, 5.0),
        ("none", 0, None, None, None, None, None),
    ]
    df = table(spark, "key string, value double", rows)
    assert_rows(describe(df, ["key"], "value", QUARTILES), expected)

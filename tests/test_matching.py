import random
from itertools import combinations

import pytest

from cohortlake.operators import components
from cohortlake.operators.components import connected_components
from cohortlake.operators.similarity import find_similar_texts
from tests.compare import assert_rows, plan_of
from tests.tables import table


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        previous, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (a != b)))
    return row[-1]


def add_typos(text, rng):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("crowd", [1, 1000])
def test_find_similar_texts_matches_brute_force(spark, crowd):
    rng = random.Random(crowd)
    stems = [
        "",
        "ab",
        "aaaaaa",
        "ana bell",
        "abababababab",
        "the same long start 1",
        "ab" * 35,
    ]
    texts = sorted({(n % 2, add_typos(stem, rng)) for stem in stems for n in range(60)})
    expected = [
        (left_key, left, right, distance)
        for (left_key, left), (right_key, right) in combinations(texts, 2)
        if left_key == right_key and (distance := edit_distance(left, right)) <= 2
    ]
    df = table(spark, "key int, text string", texts)
    assert_rows(find_similar_texts(df, ["key"], "text", crowd), expected)


@pytest.mark.parametrize("shape", ["{stem}{letter}", "{letter}{stem}{letter}"])
def test_large_block_of_long_similar_names_returns_all_pairs(spark, shape):
    names = [shape.format(stem="ab" * 1500, letter=chr(0x100 + n)) for n in range(40)]
    pairs_df = find_similar_texts(table(spark, "text string", names), [], "text")
    assert_rows(
        pairs_df, [(*pair, shape.count("letter")) for pair in combinations(names, 2)]
    )


def test_connected_components_of_chain_star_and_cycle_graphs(any_session):
    chain = random.Random(0).sample(range(100), 100)
    edges = list(zip(chain, chain[1:]))
    edges += [(150, leaf) for leaf in range(100, 150)]
    edges += [(200, 201), (201, 202), (202, 200), (201, 200), (300, 300)]
    groups = [range(100), range(100, 151), range(200, 203)]
    expected = [(node, group[0], len(group)) for group in groups for node in group]
    assert_rows(
        connected_components(table(any_session, "a int, b int", edges)), expected
    )


def test_star_graphs_converge_in_two_passes_without_broadcast(spark, monkeypatch):
    passes = []
    original_with_leaders = components._with_leaders

    def record_pass(*args, **kwargs):
        passes.append(original_with_leaders(*args, **kwargs))
        return passes[-1]

    monkeypatch.setattr(components, "_with_leaders", record_pass)
    labels = connected_components(spark.range(3000).selectExpr("id", "1500 + id % 3"))
    assert_rows(labels, [(node, node % 3, 1000) for node in range(3000)])
    assert len(passes) == 2 and "Broadcast" not in "".join(
        map(plan_of, [*passes, labels])
    )

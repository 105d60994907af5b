import pytest
from pyspark.sql import functions as F

from cohortlake.llm.exact_dedup import drop_exact_duplicates
from cohortlake.llm.selection import filter_documents
from tests.compare import assert_rows, plan_of

SCHEMA = "key string, doc_id long, text string, _salt int, `a.b` int"
DISTINCT = [
    ("k", n, text, 7, 8) for n, text in [(1, "a"), (2, "b"), (2, None), (None, "c")]
]


@pytest.mark.parametrize(
    ("how", "kept"), [("left_semi", [0]), ("left_anti", [1, 2, 3])]
)
def test_filter_handles_skewed_ids_and_conflicting_column_names(any_session, how, kept):
    docs = any_session.createDataFrame(DISTINCT * 40, SCHEMA)
    filter_keys = any_session.createDataFrame([(1, 1), (9, 9)], "doc_id long, key long")
    actual = filter_documents(docs, F.col("doc_id"), filter_keys, how)
    assert actual.dtypes == docs.dtypes
    assert_rows(actual, [DISTINCT[n] for n in kept])


def test_deduplication_salts_skewed_ids(cramped):
    deduped = drop_exact_duplicates(
        cramped.createDataFrame(DISTINCT * 40, SCHEMA).drop("_salt")
    )
    assert "_salt" in deduped._jdf.queryExecution().executedPlan().toString()
    assert_rows(deduped.select("doc_id", "text"), [row[1:3] for row in DISTINCT])


def test_unique_ids_skip_extra_text_comparison_and_shuffle(cramped):
    docs = cramped.range(50).selectExpr("id AS doc_id", "string(id % 20) AS text")
    deduped = drop_exact_duplicates(docs)
    assert plan_of(deduped).count("Exchange") == 2 and "Aggregate" not in plan_of(
        deduped
    )
    assert_rows(deduped, docs.filter("doc_id >= 30"))

"""Filter documents by key using semi-joins and anti-joins."""

from pyspark.sql import Column, DataFrame

from cohortlake.operators.joins import salted_join, prefilter_by_keys
from cohortlake.operators.skew import find_heavy_keys
from cohortlake.scratch import materialize_with_count


def filter_documents(
    docs: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Return the rows whose ``key`` is (``left_semi``) or is not (``left_anti``) in ``keys_df``.

    The join key must include the id, and ``keys_df`` must have distinct rows of ``doc_id`` and
    ``key``. Skewed ids, including null, are salted across tasks. Rows with the same key and text
    are deduplicated. All columns are preserved, regardless of their names.
    """
    internal_names = [
        name if name.lower() in ("doc_id", "text") else f"carried_{n}"
        for n, name in enumerate(docs.columns)
    ]
    df = docs.toDF(*internal_names).withColumn("key", key)
    # Shuffle texts only once, and compare them only for rows whose id may be duplicated.
    duplicate_ids, duplicate_count = materialize_with_count(
        df.groupBy("doc_id").count().filter("count > 1")
    )
    unique_docs = (
        prefilter_by_keys(df, duplicate_ids, ["doc_id"], "left_anti")
        if duplicate_count
        else df
    )
    filtered = unique_docs.join(keys_df, "key", how)
    if duplicate_count:
        heavy_keys = find_heavy_keys(df, ["doc_id"])
        duplicate_docs = salted_join(
            prefilter_by_keys(df, duplicate_ids, ["doc_id"]),
            keys_df,
            ["key"],
            how,
            heavy_keys,
        )
        filtered = filtered.unionByName(duplicate_docs.dropDuplicates(["key", "text"]))
    return filtered.select(*internal_names).toDF(*docs.columns)

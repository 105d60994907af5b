import pyarrow.parquet as pq
import pytest

from cohortlake.llm.shards import SHARD_BYTES


@pytest.fixture(scope="session")
def small_corpus(small_dir):
    columns = pq.read_table(small_dir / "documents.parquet").to_pydict()
    return list(zip(columns["doc_id"], columns["text"]))


@pytest.fixture(scope="session")
def relaying(spark):
    """Return a session with enough small shards to route their shuffle data through relays."""
    session = spark.newSession()
    session.conf.set(SHARD_BYTES, "1000")
    return session

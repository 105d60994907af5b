from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortlake.ingestion.onboarding import onboard_dataset
from cohortlake.operators.relational import SchemaMismatchError
from cohortlake.sources import Lake
from cohortlake.sources.parquet_datasets import read_parquet
from tests.compare import assert_rows


@pytest.fixture
def deliver(tmp_path):
    def write_files(files, name="in box+1"):
        for path, columns in files.items():
            (tmp_path / name / path).parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(pa.table(columns), tmp_path / name / path)
        return tmp_path / name

    return write_files


def test_reads_recursively_and_unions_by_column_name(spark, deliver):
    files = {
        "1.parquet": {"a.b": [1], "c": ["x"]},
        "later/2 [%41].parquet": {"c": ["y", "y"], "a.b": [2, 2]},
        "later/still/3.parquet": {"a.b": [3], "c": ["z"]},
    }
    folder = deliver(files)
    (folder / "_SUCCESS").touch()
    pq.write_metadata(pa.schema({"other": pa.int8()}), folder / "_common_metadata")
    df = read_parquet(spark, [folder, folder / "1.parquet"])
    assert df.columns == ["a.b", "c"]
    assert_rows(df, [(1, "x"), (2, "y"), (2, "y"), (3, "z")])


def test_discovers_partition_columns_only_below_base_path(spark, deliver):
    files = {
        "april/site=A/1.parquet": {"n": [1]},
        "may/site=B C/1.parquet": {"n": [2]},
        "rest.parquet": {"site": ["D"], "n": [3]},
    }
    folder = deliver(files)
    assert_rows(read_parquet(spark, folder), [(1, "A"), (2, "B C"), (3, "D")])
    assert read_parquet(spark, folder / "april/site=A").columns == ["n"]


def test_differing_types_are_widened(spark, deliver):
    noon = datetime(2024, 3, 10, 12)
    columns = {
        "integers": (pa.array([1], pa.int8()), [2**40], "bigint", [1, 2**40]),
        "numbers": ([1], [2.5], "double", [1.0, 2.5]),
        "times": (
            [date(2024, 3, 9)],
            [noon],
            "timestamp_ntz",
            [datetime(2024, 3, 9), noon],
        ),
        "codes": ([7], ["007"], "string", ["7", "007"]),
        "amounts": ([Decimal("0.10")], [2.5], "string", ["0.10", "2.5"]),
        "once_empty": ([None], [True], "boolean", [None, True]),
        "always_empty": ([None], [None], "string", [None, None]),
        "lists": ([[1]], [[2, None]], "array<bigint>", [[1], [2, None]]),
    }
    files = {
        f"{n}.parquet": {name: case[n] for name, case in columns.items()}
        for n in (0, 1)
    }
    df = read_parquet(spark, deliver(files))
    assert df.dtypes == [(name, case[2]) for name, case in columns.items()]
    values = df.orderBy("integers").toArrow().to_pydict()
    assert values == {name: case[3] for name, case in columns.items()}


def test_nanoseconds_are_rounded_down_in_any_time_zone(spark, deliver):
    # The second timestamp falls in the session time zone's DST gap.
    nanos = [-1, 1_710_037_800_123_456_789, None]
    types = {"local": pa.timestamp("ns"), "instant": pa.timestamp("ns", "UTC")}
    folder = deliver(
        {"1.parquet": {name: pa.array(nanos, dtype) for name, dtype in types.items()}}
    )
    df = read_parquet(spark, folder)
    assert df.dtypes == [("local", "timestamp_ntz"), ("instant", "timestamp")]
    for timestamps in df.toArrow().columns:
        assert timestamps.cast(pa.int64()).to_pylist() == [
            -1,
            1_710_037_800_123_456,
            None,
        ]


def test_filters_and_projections_are_pushed_down_for_each_file_schema(spark, deliver):
    files = {
        f"{n}.parquet": dict.fromkeys("ab" if n % 2 else "ba", [n]) for n in range(6)
    }
    filtered_df = read_parquet(spark, deliver(files)).filter("a > 3").select("a")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("GreaterThan(a,3)") == plan.count("struct<a:bigint>") == 2
    assert "Exchange" not in plan


def test_empty_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_parquet(spark, tmp_path)


def test_schema_mismatch_reports_file_and_leaves_table_intact(spark, deliver, tmp_path):
    lake = Lake(spark, tmp_path / "lake")
    valid_columns = {"a": [1], "b": ["x"]}
    onboard_dataset(lake, "visits", deliver({"1.parquet": valid_columns}), "parquet")

    def write_third_file(columns):
        return deliver({"2.parquet": valid_columns, "3.parquet": columns})

    with pytest.raises(
        SchemaMismatchError, match=r"Input 3 .*3\.parquet.* adds \['c'\]"
    ):
        onboard_dataset(
            lake, "visits", write_third_file(valid_columns | {"c": [1]}), "parquet"
        )
    with pytest.raises(SchemaMismatchError, match=r"Input 3 .* lacks \['b'\]"):
        read_parquet(spark, write_third_file({"a": [1]}))
    with pytest.raises(
        TypeError, match=r"Column b is array<bigint> in .*3\.parquet but string"
    ):
        read_parquet(spark, write_third_file(valid_columns | {"b": [[1]]}))
    assert_rows(lake.refined.read("visits"), [(1, "x")])

"""Tests for reading JSON Lines files. All files, including the malformed ones, are synthetic."""

import json

import pytest
from pyspark.sql import functions as F
from cohortlake.ingestion.onboarding import onboard_dataset
from cohortlake.sources import Lake
from cohortlake.sources.json_lines import read_json_line_records, detect_json_formats
from tests.compare import assert_rows, plan_of

VALID_RECORDS = [
    '{"n": 1, "code": "007", "x": 0.50, "ok": true, "note": " a\\r\\n\\"b\\" \\\\ é😀\u2028"}',
    '{"n": -2, "code": "12", "x": 3, "ok": null, "note": "NULL", "tags": [1.10, {"k": "v"}]}',
    '{"n": "", "N": 1e400, "big": 12345678901234567890, "note": ""}',
    "{}",
]
INVALID_LINES_BY_REASON = {
    "invalid_json": [
        '{"n": 1',
        '{"n": 1}}',
        "{}{}",
        "{},{}",
        "{'n': 1}",
        '{"n": NaN}',
        " x",
        "}",
    ]
    + ['{"n": 1}],[]]', '{"n": "a\tb"}', '{"n": 01}', '{"n": 1,}', " ", '{"n": "open'],
    "not_an_object": ["7", "null", '"{}"', '[{"n": 1}]', "[]"],
}


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.mark.parametrize("infer_types", [False, True])
def test_json_lines_and_json_array_produce_same_table(tmp_path, lake, infer_types):
    (tmp_path / "array.json").write_text("[\n" + ",\n".join(VALID_RECORDS) + "\n]")
    for name in ("lines.json", "lines.jsonl"):
        (tmp_path / name).write_bytes("\r\n\n".join(VALID_RECORDS).encode("utf-8-sig"))
    array_df, *lines_dfs = [
        onboard_dataset(
            lake, name.replace(".", "_"), tmp_path / name, infer_types=infer_types
        )
        for name in ("array.json", "lines.json", "lines.jsonl")
    ]
    assert array_df.count() == len(VALID_RECORDS)
    for lines_df in lines_dfs:
        assert lines_df.dtypes == array_df.dtypes
        assert_rows(lines_df, array_df)


def test_large_file_is_read_in_parallel_without_a_shuffle(spark, tmp_path):
    (tmp_path / "log").write_text(
        "".join(json.dumps({"n": n}) + "\n" for n in range(5000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    records = read_json_line_records(session, [str(tmp_path / "log")])
    assert records.select(F.spark_partition_id()).distinct().count() > 5
    assert "Exchange" not in plan_of(records)
    assert_rows(records.select("record"), [(f'{{"n":{n}}}',) for n in range(5000)])


def test_json_format_is_detected_per_file(spark, tmp_path, lake):
    documents = ['[{"n": 1},\n{"n": 2}]', '{\n"n":\n{"m": 3}\n}', '[\n{"n": 0}\n', "\n"]
    lines = ['{"n": 4}', '{"n": 5}\n{"n"', 'n": 0}\n{"n": 6}\n{"n": 7}\n{"n"']
    (folder := tmp_path / "inbox").mkdir()
    for file_no, text in enumerate(documents + lines):
        (folder / str(file_no)).write_text(text)
    paths_by_format = detect_json_formats(spark, [str(folder)])
    assert ["".join(path[-1] for path in paths) for paths in paths_by_format] == [
        "0123",
        "456",
    ]
    assert_rows(onboard_dataset(lake, "log", folder, "json"), [*"124567", ('{"m":3}',)])
    rejected = lake.quarantine.read("log").selectExpr("right(path, 1)", "text")
    assert_rows(
        rejected,
        [("2", None), ("3", None), ("5", '{"n"'), ("6", 'n": 0}'), ("6", '{"n"')],
    )

"""Tests for CSV and JSON handling. The malformed and unusually quoted files are synthetic."""

import csv
import io
import json
import math
import random
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from cohortlake.sources.csv_datasets import read_csv
from cohortlake.sources.csv_files import (
    csv_records,
    decode_text,
    read_export,
    write_csv,
)
from cohortlake.sources.json_files import (
    NUMBER_MARKER,
    extract_fields,
    read_keyed_json,
    record_texts,
)
from tests.compare import assert_rows, read_csv_parts
from tests.tables import table

CELL_FRAGMENTS = [
    "a",
    "é",
    "😀",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\r",
    " ",
    "\\",
    "\t",
    "#",
    "'",
    "\0",
]


def random_cell(rng):
    return "".join(rng.choices(CELL_FRAGMENTS, k=rng.randrange(5)))


def parse_csv_records(spark, *contents):
    files = table(spark, "file_no bigint, content binary", enumerate(contents))
    return csv_records(files).select("file_no", "record_no", "cells")


def test_parses_stdlib_csv_writer_output(spark):
    rng, contents, expected = random.Random(0), [], []
    for file_no in range(60):
        rows = [[random_cell(rng) for _ in range(3)] for _ in range(20)]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting).writerows([["a", "b,\n", "c"], *rows])
        contents.append(buffer.getvalue().encode())
        expected += [
            (file_no, n, [c or None for c in row])
            for n, row in enumerate(rows, start=1)
        ]
    assert_rows(parse_csv_records(spark, *contents), expected)


def test_handles_ragged_records_blank_lines_and_embedded_quotes(spark):
    content = b"\r\n\na,b\r\n\r\n1\n1,2,3\n,\n \n5'1\",x\ny,6'2\""
    cells = [
        ["1", None],
        ["1", "2"],
        [None, None],
        [" ", None],
        ["5'1\"", "x"],
        ["y", "6'2\""],
    ]
    assert_rows(
        parse_csv_records(spark, content),
        [(0, n, row) for n, row in enumerate(cells, start=1)],
    )


def test_large_quoted_field_is_not_truncated(spark):
    content = b'a,b\n"' + b'x"",\n' * 200_000 + b'",1\n'
    assert_rows(parse_csv_records(spark, content), [(0, 1, ['x",\n' * 200_000, "1"])])


def test_invalid_utf8_triggers_latin1_fallback_for_whole_file(spark):
    cases = {
        "José".encode(): "José",
        "José".encode("utf-8-sig"): "José",
        "José".encode("latin-1"): "José",
        "é".encode("utf-8-sig") + b"\xe9": "ï»¿Ã©é",
        b"\xed\xa0\x80": "í\xa0\x80",
        b"": "",
    }
    files = table(spark, "content binary", cases)
    assert_rows(files.select("content", decode_text("content")), cases.items())


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(1)
    path = str(tmp_path / "out")
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, math.inf, -math.inf, None]
    timestamps = [datetime(2024, 3, 10, 2, 30, 0, 1), datetime(1, 1, 1), None]
    rows = [
        (
            random_cell(rng) or None,
            rng.choice(numbers),
            rng.choice(timestamps),
            last_cell,
        )
        for last_cell in [random_cell(rng) or None for _ in range(1500)] + ["NULL"]
    ]
    df = table(spark, "a string, n double, at timestamp_ntz, z string", rows)
    write_csv(df, path)
    assert_rows(read_csv(spark, path, dict(df.dtypes), missing_tokens=()), rows)
    assert_rows(read_export(spark, path, dict(df.dtypes)), rows)
    exported_strings = [
        (row["a"] or None, row["z"] or None) for row in read_csv_parts(path)
    ]
    assert_rows(df.select("a", "z"), exported_strings)


def test_single_column_csv_preserves_empty_rows(spark, tmp_path):
    write_csv(table(spark, "a string", ["x", None, ""]), str(tmp_path / "out"))
    assert_rows(read_csv(spark, str(tmp_path / "out")), [("x",), (None,), (None,)])


def test_nested_values_are_written_as_json(spark, tmp_path):
    write_csv(
        table(spark, "a array<string>, n double", [(["x"], math.nan)]),
        str(tmp_path / "out"),
    )
    assert read_csv_parts(tmp_path / "out") == [{"a": '["x"]', "n": ""}]


def test_read_csv_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, str(tmp_path / "absent.csv"))


def test_record_texts_extracts_only_objects_from_valid_json(spark):
    invalid = [
        "",
        '[{"a":1}',
        '[{"a":1}] x',
        "[{}]]",
        "{},{}",
        "[{},]",
        "[{'a':1}]",
        '[{"a":NaN}]',
    ]
    cases = {
        '[{"b":1}, 7, null, [{}], "{}", "\\u007b}", {"a":"x"}]': [
            '{"b":1}',
            '{"a":"x"}',
        ],
        ' \n{"a": [1, 2]} ': ['{"a":[1,2]}'],
        "[]": [],
        '"{}"': [],
        **dict.fromkeys([*invalid, "[{}],[]] x", f'[{{}}],["{NUMBER_MARKER}"]] x']),
    }
    files = table(spark, "content string", cases)
    assert_rows(files.select("content", record_texts("content")), cases.items())


def test_field_paths_are_case_sensitive_and_require_object_parent(spark):
    cases = {
        '{"id": 1, "name": {"given": {"z": 1, "a": true}}}': ("1", '{"z":1,"a":true}'),
        '{"name": [{"given": "x"}], "id": " a "}': (" a ", None),
        '{"name": "{\\"given\\": 1}", "id": ""}': (None, None),
        '{"name": null, "ID": "a"}': (None, None),
    }
    paths = {"id": "id", "given": "name.given"}
    fields = extract_fields(table(spark, "record string", cases), paths)
    assert_rows(fields, [(record, *values) for record, values in cases.items()])


def test_keyed_json_accepts_arbitrary_keys(spark, tmp_path):
    path = tmp_path / "lookup.json"
    path.write_text(
        json.dumps({'a."é"': {"n": 1, "tags": ["x"]}, "": {"n": 2.5}}, indent=2)
    )
    types = {"name": "string", "n": "double", "tags": "array<string>"}
    assert_rows(
        read_keyed_json(spark, str(path), types),
        [('a."é"', 1.0, ["x"]), ("", 2.5, None)],
    )

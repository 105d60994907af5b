"""Tests for single-pass JSON parsing, using synthetic valid and malformed records."""

import json
import random

import pytest
from pyspark.sql import functions as F
from cohortlake.sources import json_files
from cohortlake.sources.json_files import (
    NUMBER_MARKER,
    all_fields,
    extract_fields,
    json_records,
)
from tests.compare import assert_rows
from tests.tables import table

FIELD_PATHS = {"id": "id", "given": "name.given"}
VALID_JSON = '[{"id":7,"name":{"given":"Zo\\u00eb \\"Z\\""}}, null, {"id":"","x":[1,{"y":true}]}, {}]'
EDGE_CASE_JSON = [
    None,
    "",
    "[]",
    "[null]",
    '{"id":1}',
    '[{"id":1}, 7, "", "{}", [{"id":2}], {"id":3}]',
    '[{"name":"flat","id":1}, {"name":[{"given":"x"}],"id":2}, {"name":"","id":3}]',
    '[{"id":1.10}, {"id":-0}, {"id":1e2}, {"id":[12345678901234567890]}]',
    '[{"id":1,"id":null}, {"id":null,"id":2}, {"ID":3,"misfit":4}]',
    '[{"id":"\\ud800"}, {"id":["😀", "\\n"]}]',
    '[{"id":1}],[{"id":2}]',
    '[{"id":1}],[{"id":2}]]} x',
    '[{"id":1}]],"other":[[]',
    f'[{{"id":"{NUMBER_MARKER}1"}}]',
    f'[{{"id":1}}],[{{"{NUMBER_MARKER}":"end"}}]]}}',
    json.dumps([{"id": 'x"\n' * 50_000}]),
]


def create_files_df(spark, contents):
    return table(spark, "file_no bigint, content string", enumerate(contents))


def generate_corrupted_json(count):
    rng = random.Random(0)
    for _ in range(count):
        pos = rng.randrange(len(VALID_JSON))
        replacement = rng.choice(["", *"[]{}\",:\\1.'"])
        yield VALID_JSON[:pos] + replacement + VALID_JSON[pos + rng.randrange(3) :]


def test_single_pass_parsing_matches_two_pass_parsing(spark):
    files = create_files_df(
        spark, [VALID_JSON, *EDGE_CASE_JSON, *generate_corrupted_json(2000)]
    )
    records = json_records(files, keep_empty=True)
    single_pass_df = json_files.json_fields(files, FIELD_PATHS)
    two_pass_df = extract_fields(records, FIELD_PATHS)
    assert single_pass_df.dtypes == two_pass_df.drop("record").dtypes
    assert_rows(single_pass_df, two_pass_df.drop("record"))

    empty_to_null = F.transform_values(
        "fields", lambda _, value: F.when(value != "", value)
    )
    single_pass_df = json_files.json_fields(files).withColumn(
        "fields", F.to_json(empty_to_null)
    )
    two_pass_df = records.withColumn("fields", F.to_json(all_fields("record")))
    assert_rows(single_pass_df, two_pass_df.drop("record"))

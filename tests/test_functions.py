import math
import os
import sys
from datetime import date, datetime, timedelta, timezone

from cohortlake.functions.columns import column, deduplicate_column_names
from cohortlake.functions.dates import (
    DAY_FIRST,
    format_audit_timestamp,
    parse_date,
    parse_timestamp,
)
from cohortlake.functions.measures import exceeds, is_finite
from cohortlake.functions.text import (
    WHITE_SPACE,
    dataset_name,
    normalize_label,
    null_if_missing,
)
from tests.awkward import BAD_DATES
from tests.compare import assert_rows
from tests.tables import table


def assert_expression_results(spark, data_type, expression, cases):
    assert_rows(
        table(spark, f"value {data_type}", cases).select("value", expression),
        cases.items(),
    )


def test_parse_timestamp_requires_exact_format_and_valid_date(spark):
    cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "03/04/2024": datetime(2024, 3, 4),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "1582-10-10": datetime(1582, 10, 10),
        "18-09-2024": None,
        "03/04/2024 10:00:00": None,
        "2024-01-01 23:59:60": None,
        "٢٠٢٤-01-01": None,
        **dict.fromkeys(BAD_DATES),
    }
    assert_expression_results(spark, "string", parse_timestamp("value"), cases)


def test_parse_date_supports_day_first_and_custom_formats(spark):
    cases = {
        "18-09-2024": date(2024, 9, 18),
        "03/04/2024": date(2024, 4, 3),
        "03/04-2024": None,
    }
    assert_expression_results(spark, "string", parse_date("value", DAY_FIRST), cases)
    cases = {"03.04.2024": date(2024, 4, 3), "03x04x2024": None}
    assert_expression_results(
        spark, "string", parse_date("value", ["dd.MM.yyyy"]), cases
    )


def test_audit_timestamp_is_utc(spark):
    timestamp = datetime(2026, 2, 1, 0, 59, tzinfo=timezone(timedelta(hours=1)))
    assert_rows(
        spark.range(1).select(format_audit_timestamp(timestamp)),
        [("2026-01-31T23:59:00Z",)],
    )


def test_normalize_label_trims_all_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = {chr(n) for n in range(sys.maxunicode) if chr(n).isspace()} - set(
        separators
    )
    assert set(WHITE_SPACE) == spaces
    cases = {
        f"{WHITE_SPACE}Likely  ÉX{WHITE_SPACE}": "likely  éx",
        WHITE_SPACE: "",
        None: None,
    }
    assert_expression_results(spark, "string", normalize_label("value"), cases)


def test_null_if_missing_requires_exact_token_match(spark):
    cases = {
        "NULL": None,
        "": None,
        "#N/A N/A": None,
        "Null": "Null",
        " NA": " NA",
        "NAN": "NAN",
    }
    assert_expression_results(spark, "string", null_if_missing("value"), cases)


def test_dataset_name_matches_os_path(spark):
    paths = [
        "in/a.log.json",
        "a",
        "in.x/a",
        "in/.env",
        "..a",
        ".a.b",
        "a.",
        "a..b",
        "in/",
        "a\n.b",
    ]
    cases = {path: os.path.splitext(os.path.basename(path))[0] for path in paths}
    assert_expression_results(spark, "string", dataset_name("value"), cases)


def test_nan_is_neither_finite_nor_above_threshold(spark):
    cases = {7.0: False, 7.1: True, math.inf: True, math.nan: False, None: None}
    assert_expression_results(spark, "double", exceeds("value", 7.0), cases)
    cases = {7.0: True, math.inf: False, -math.inf: False, math.nan: False, None: None}
    assert_expression_results(spark, "double", is_finite("value"), cases)


def test_column_helpers_handle_duplicate_names_and_special_characters(spark):
    names = deduplicate_column_names(
        ["sex", "Sex", "sex_2", "source"], taken=["Source"]
    )
    assert list(names.values()) == ["sex", "Sex_2", "sex_2_2", "source_2"]
    assert_rows(spark.range(1).toDF("a.`b`").select(column("a.`b`")), [(0,)])

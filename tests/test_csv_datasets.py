"""Tests for reading CSV datasets from storage. All files, including malformed ones, are synthetic."""

import csv
import gzip
import io
import math
import random

import pytest
from pyspark.sql import functions as F

from cohortlake.cli import main
from cohortlake.ingestion.onboarding import onboard_dataset
from cohortlake.session import ROWS_PER_TASK
from cohortlake.sources import Lake, Sources
from cohortlake.sources.column_types import KINDS, infer_column_types
from cohortlake.sources.csv_datasets import CsvDataset, read_csv
from tests.compare import assert_rows, plan_of, read_csv_parts, read_json_parts
from tests.tables import table

SINGLE_LINE_TOKENS = ["a", "é", ",", '"', '""', " ", "\\", "\t", "#", "'", "\0", "\x85"]


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes ``{name: text or bytes}`` to a directory and returns its path."""

    def write_files(files):
        for name, content in files.items():
            path = tmp_path / "inbox" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode() if isinstance(content, str) else content)
        return tmp_path / "inbox"

    return write_files


def session_with_splits(spark, split_bytes, rows_per_task=100_000):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    session.conf.set("spark.sql.files.maxPartitionNum", "16")
    session.conf.set(ROWS_PER_TASK, str(rows_per_task))
    return session


def to_csv_text(rows, **options):
    buffer = io.StringIO()
    csv.writer(buffer, **options).writerows(rows)
    return buffer.getvalue()


def random_rows(rng, tokens, count):
    def random_cell():
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    return [[str(n), random_cell(), random_cell()] for n in range(count)]


def empty_to_null(rows):
    return [[cell or None for cell in row] for row in rows]


@pytest.mark.parametrize(
    "breaks", [[], ["\n", "\r\n", "\r"]], ids=["regular", "line breaks"]
)
def test_result_is_independent_of_encoding_column_order_and_splits(
    spark, deliver, breaks
):
    rng, files, expected = random.Random(0), {}, []
    for file_no in range(12):
        rows = random_rows(rng, SINGLE_LINE_TOKENS + breaks, 60) + [
            ["last", "José", "Müller"]
        ]
        column_order = rng.sample(range(3), 3) if file_no else range(3)
        reordered = [
            [row[i] for i in column_order] for row in [["n", "né", "a,b"], *rows]
        ]
        text = to_csv_text(
            reordered, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        )
        files[f"{file_no:02}.csv"] = text.encode(
            ["utf-8", "utf-8-sig", "latin-1"][file_no % 3]
        )
        expected += empty_to_null(rows)
    dataset = CsvDataset(session_with_splits(spark, 300), deliver(files))
    assert {file.is_regular for file in dataset.files} == {not breaks}
    assert dataset.cells().columns == ["n", "né", "a,b"]
    assert_rows(dataset.cells(), expected)


def test_large_regular_file_is_read_in_parallel_without_shuffle(spark, deliver):
    rows = [[str(n), f'"{n}", é'] for n in range(5000)]
    folder = deliver({"big.csv": to_csv_text([["n", "text"], *rows]).encode("latin-1")})
    result = read_csv(session_with_splits(spark, 10_000), folder)
    assert result.select(F.spark_partition_id()).distinct().count() > 5
    assert "Exchange" not in plan_of(result)
    assert_rows(result, rows)


@pytest.mark.parametrize("task_rows", [100_000, 20])
def test_split_can_start_anywhere_in_quoted_field(spark, deliver, task_rows):
    # Fields that resemble records, span multiple splits, or leave the quote state ambiguous at line ends.
    cells = [
        "1,2,3\n" * 60,
        '\n"a","b"\n' * 9,
        ',\n"",\n',
        "\n",
        ",\n,",
        "plain",
        "\n\n\r\n",
    ]
    rng = random.Random(1)
    rows = [[str(n), rng.choice(cells), rng.choice(cells)] for n in range(40)]
    folder = deliver(
        {"big.csv": "\n" * 70 + to_csv_text([["lab_id", "two\nlines", "c"], *rows])}
    )
    session = session_with_splits(spark, 61, task_rows)
    labs = Sources(session, {"lab_results": folder})["lab_results"].orderBy("row_seq")
    assert labs.columns == ["lab_id", "two\nlines", "c", "row_seq"]
    assert [[str(row[0]), *row[1:3]] for row in labs.collect()] == rows


def test_handles_ragged_records_blank_lines_and_stray_quotes(spark, deliver):
    files = {
        "1.csv": "a,b\r\n\r\n1\n1,2,3\n,\r\n",
        "2.csv": 'b,a\n \n5\'1",x\ny,6\'2"\n"q"r,lone\rreturn',
        "3.csv": "\n\r\n",
        "4.csv": "b,a",
        "5.csv": "",
    }
    expected = [
        ("1", None),
        ("1", "2"),
        (None, None),
        (None, " "),
        ("x", "5'1\""),
        ("6'2\"", "y"),
    ]
    assert_rows(read_csv(spark, deliver(files)), [*expected, ("lone\rreturn", "qr")])


def test_invalid_utf8_in_any_split_triggers_per_file_latin1_fallback(spark, deliver):
    lines = "name\n" + "é\n" * 400
    folder = deliver({"good.csv": lines, "mixed.csv": lines.encode() + b"\xe9\n"})
    counts = read_csv(session_with_splits(spark, 200), folder).groupBy("name").count()
    assert_rows(counts, [("é", 401), ("Ã©", 400)])


def test_handles_unusual_file_and_column_names(spark, deliver):
    files = {
        "a b+%20[1]{2}*é.csv": "x,x,X,,a.`b`,_file\nx,x,X,,a.`b`,_file\n",
        "deep/er.csv.gz": gzip.compress(b"_file,a.`b`,,X,x,x\n6,5,4,3,1,2\n"),
        "z?.csv": 'x,X,x,,_file,a.`b`\n1,3,2,"4\n",6,5\n',
        "_SUCCESS": "no,table",
    }
    result = read_csv(spark, deliver(files))
    assert result.columns == ["x", "x_2", "X_3", "_2", "a.`b`", "_file"]
    assert_rows(
        result,
        [("x", "x", "X", None, "a.`b`", "_file"), "123456", [*"123", "4\n", *"56"]],
    )


def test_raises_on_missing_header_or_unterminated_quote(spark, deliver):
    with pytest.raises(FileNotFoundError, match="No file with a CSV header"):
        read_csv(spark, deliver({"blank.csv": "\n"}))
    with pytest.raises(ValueError, match="cut.csv ends inside a quoted cell"):
        read_csv(spark, deliver({"cut.csv": 'a,b\n1,"never\nclosed\n'}))


def test_type_inference_assigns_each_value_exactly_one_kind(spark):
    cells_by_kind = {
        "missing": [None],
        "integer": ["0", "-0", "17", "9223372036854775807", "-9223372036854775808"],
        "decimal": ["1.5", "-0.0", "1e5", "2E-3", "1.0E+400", "Infinity", "-Infinity"],
        "boolean": ["tRue", "FALSE"],
        "text": [
            "007",
            "+5",
            " 5",
            "5 ",
            "5\n",
            "1.5\n",
            "1.",
            ".5",
            "01.5",
            "1e",
            "-",
            "٣",
            "1,5",
        ]
        + [
            "9223372036854775808",
            "inf",
            "+Infinity",
            "0x1F",
            "1d",
            "yes",
            "true ",
            "2024-01-31",
        ],
    }
    cases = [(kind, cell) for kind, cells in cells_by_kind.items() for cell in cells]
    df = spark.range(1).select(
        *[F.lit(cell).cast("string").alias(repr(cell)) for _, cell in cases]
    )
    types = {"integer": "bigint", "decimal": "double", "boolean": "boolean"}
    expected = [
        (
            repr(cell),
            types.get(kind, "string"),
            *[int(kind == other) for other in KINDS],
        )
        for kind, cell in cases
    ]
    assert_rows(infer_column_types(df), expected)
    assert_rows(
        infer_column_types(table(spark, "a string", [])),
        [("a", "string", 0, 0, 0, 0, 0)],
    )


def test_load_produces_typed_table_and_encoding_report(spark, deliver, lake):
    folder = deliver(
        {"a.csv": "name,n,zip\n李,1,10115\n", "b.csv": b"zip,n,name\n1067,2,Jos\xe9\n"}
    )
    options = [f"--table=people={folder}", f"--lake={lake.root}", "--types=zip=string"]
    main(["load_csv_datasets", *options])
    assert_rows(lake.refined.read("people"), [("李", 1, "10115"), ("José", 2, "1067")])
    entries = read_json_parts(lake.refined.path("people_files.json"))
    report = [list(entry.values()) for entry in entries]
    paths = [(folder / name).as_uri() for name in ("a.csv", "b.csv")]
    assert report == [
        [1, paths[0], "UTF-8", 2, False],
        [2, paths[1], "ISO-8859-1", 2, True],
    ]


def test_onboarding_preserves_values_across_mixed_encodings_and_column_orders(
    deliver, lake
):
    files = {
        "1.csv": "name,seen_date,n\n李,03/04/2024,1\n",
        "2.csv": "n,seen_date,name\r\n2,,José Müller\r\n".encode("latin-1"),
    }
    refined = onboard_dataset(lake, "visits", deliver(files), "csv", infer_types=True)
    assert_rows(refined, [("李", "2024-04-03", 1), ("José Müller", None, 2)])
    exported = read_csv_parts(lake.exports.path("visits.csv"))
    assert sorted(row["name"] for row in exported) == ["José Müller", "李"]


@pytest.mark.parametrize(
    ("content", "reason"),
    [("a,b\r\nJosé,2\r\n".encode("utf-16"), "UTF-16"), (b"a,b\r1,2\r3,4\r", "lone CR")],
)
def test_rejects_unsupported_encoding_or_line_endings(spark, tmp_path, content, reason):
    (tmp_path / "visits.csv").write_bytes(content)
    with pytest.raises(ValueError, match=rf"Input 1 .*visits\.csv.*{reason}"):
        read_csv(spark, tmp_path)

import gzip
import json
import os
import random
from codecs import BOM_UTF8
from collections import defaultdict

import pytest

from cohortlake.ingestion.archive import archive_dataset, read_archive, read_large_files
from cohortlake.ingestion.onboarding import detect_format, onboard_dataset
from cohortlake.sources import Lake
from cohortlake.sources.lines import WHOLE_FILE_BYTES
from tests.compare import assert_rows


def write_delivery(folder, files):
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return [str(folder)]


def read_restored_files(zone):
    versions = defaultdict(bytes)
    for chunk in read_large_files(zone).orderBy("split", "position").collect():
        versions[os.path.basename(chunk.path), chunk.modified_at] += chunk.content
    return sorted((name, content) for (name, _), content in versions.items())


def test_large_files_round_trip_byte_for_byte(narrow, tmp_path):
    text = "a,b\r\n\n\nJosé,\r\0\n".encode("latin-1") * 150
    large_files = {
        "closed.csv": text,
        "open 1+[%41].csv": text + b"x",
        "marked.csv": BOM_UTF8 + text,
        "marked_and_open.csv": BOM_UTF8 * 2 + b"\n" + (BOM_UTF8 + b"\n") * 600 + b"\r",
        "one_line.json": b"x" * 2500,
        "line_feeds.csv": b"\n" * 2000,
        "noise.snappy.parquet": random.Random(1).randbytes(3000),
    }
    small_files = {"at_the_limit.csv": b"y" * 1000}
    raw = Lake(narrow, tmp_path / "lake").raw
    archive_dataset(
        raw, "visits", write_delivery(tmp_path / "inbox", large_files | small_files)
    )
    assert read_restored_files(raw) == sorted(large_files.items())
    assert_rows(read_archive(raw).select("content"), [(b"y" * 1000,)])


def test_large_file_is_archived_once_per_version(narrow, tmp_path):
    raw = Lake(narrow, tmp_path / "lake").raw
    first = b"1\n" * 600
    second = b"2\n" * 600
    paths = write_delivery(tmp_path / "inbox", {"a.csv": first})
    os.utime(tmp_path / "inbox/a.csv", (1_700_000_000, 1_700_000_000))
    archive_dataset(raw, "visits", paths)
    archive_dataset(raw, "visits", paths)
    archive_dataset(
        raw, "visits", write_delivery(tmp_path / "inbox", {"a.csv": second})
    )
    assert read_restored_files(raw) == [("a.csv", first), ("a.csv", second)]


def test_large_compressed_file_is_archived_without_decompression(spark, tmp_path):
    session = spark.newSession()
    compressed = gzip.compress(b"a,b\n1,2\n")
    session.conf.set(WHOLE_FILE_BYTES, "10")
    raw = Lake(session, tmp_path / "lake").raw
    archive_dataset(
        raw, "visits", write_delivery(tmp_path / "inbox", {"a.csv.gz": compressed})
    )
    assert_rows(read_archive(raw).select("content"), [(compressed,)])
    assert read_restored_files(raw) == []


def test_onboarding_reads_large_file_in_chunks(narrow, tmp_path):
    rows = [(str(n), "Müller") for n in range(250)]
    content = "\n".join(map(",".join, [("id", "name"), *rows])).encode("latin-1")
    lake = Lake(narrow, tmp_path / "lake")
    assert_rows(
        onboard_dataset(
            lake, "visits", write_delivery(tmp_path / "inbox", {"a.csv": content})
        ),
        rows,
    )
    assert read_restored_files(lake.raw) == [("a.csv", content)]


def test_single_line_json_array_is_archived_in_small_chunks(narrow, tmp_path):
    content = json.dumps([{"n": n} for n in range(150)]).encode()
    lake = Lake(narrow, tmp_path / "lake")
    refined = onboard_dataset(
        lake, "log", write_delivery(tmp_path / "inbox", {"a.json": content})
    )
    assert_rows(refined, [(str(n),) for n in range(150)])
    chunks = [
        row.content
        for row in read_large_files(lake.raw).sort("split", "position").collect()
    ]
    assert b"".join(chunks) == content
    assert max(map(len, chunks)) < 20


@pytest.mark.parametrize(
    ("folder", "names", "expected"),
    [
        ("inbox", ["a.CSV", "b.csv.gz", "_SUCCESS"], "csv"),
        ("inbox.v2", ["part-0.snappy.parquet"], "parquet"),
        ("inbox.jsonl", ["part-0"], "jsonl"),
        ("inbox", ["a.csv", "b.json"], None),
        ("inbox", ["a.txt"], None),
        ("inbox", [], None),
    ],
)
def test_detects_directory_format_from_extensions(
    spark, tmp_path, folder, names, expected
):
    assert (
        detect_format(
            spark, write_delivery(tmp_path / folder, dict.fromkeys(names, b"x"))
        )
        == expected
    )

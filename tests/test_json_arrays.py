import json
import os
import random
from codecs import BOM_UTF8
from cohortlake.sources.json_arrays import read_array_records, find_large_arrays
from cohortlake.sources.json_files import restore_number_literals

EDGE_CASE_STRINGS = [
    "}",
    "{",
    "]",
    "[",
    '"',
    "\\",
    '"},{"',
    '\\"}',
    "}]",
    "\n",
    'é"',
    "é}",
    " ",
    "x",
]


def random_json_value(rng, depth=0):
    kind = rng.randrange(5 if depth < 3 else 3)
    if kind == 0:
        return rng.choice([None, True, 7, -2.5])
    if kind < 3:
        return "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(6)))
    children = [random_json_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return (
        children
        if kind == 3
        else {
            f"{rng.choice(EDGE_CASE_STRINGS)}{n}": child
            for n, child in enumerate(children)
        }
    )


def scan_json_files(session, folder, files):
    for name, content in files.items():
        (folder / name).write_bytes(content)
    uris = find_large_arrays(session, [str(folder)])
    assert len(uris) == len(files)
    rows = (
        read_array_records(session, uris)
        .withColumn("record", restore_number_literals("record"))
        .collect()
    )
    records = [json.loads(row.record) for row in rows if row.record]
    return records, {
        os.path.basename(row.path): row.reason for row in rows if row.reason
    }


def test_split_array_records_match_standard_json_parser(narrow, tmp_path):
    rng = random.Random(1)
    elements = [random_json_value(rng) for _ in range(400)]
    # Each of these two records is larger than an input split.
    elements[100:100] = [{"long": '{"a":[1]},' * 400}, {"deep": [{"a": {}}] * 400}]
    compact = json.dumps(elements, separators=(",", ":"), ensure_ascii=False)
    body = json.dumps([{"n": n} for n in range(300)])
    valid = {
        "one line+[%41].json": compact.encode(),
        "latin.json": compact.encode("latin-1"),
        "indented.json": BOM_UTF8 + f"\r\n {json.dumps(elements, indent=1)}\n".encode(),
    }
    # Synthetic malformed files, each with a single defect.
    invalid = {
        "cut.json": body[:-4],
        "unclosed.json": body[:-1],
        "brace_after.json": body + "}",
        "text_after.json": body + " x",
        "twice.json": body + body,
        "twice_with_comma.json": f"{body},{body}",
        "no_comma.json": body.replace('150}, {"n"', '150} {"n"'),
        "last_comma.json": body[:-1] + ",]",
        "stray_quotes.json": body.replace(" 20}", ' 2"0}').replace(" 280}", ' 2"80}'),
        "bad_value.json": body.replace("150", "x"),
    }
    empty = {"numbers.json": json.dumps([*range(500)]), "blank.json": f"[{' ' * 1500}]"}
    bad_files = {name: text.encode() for name, text in (invalid | empty).items()}

    records, rejected = scan_json_files(narrow, tmp_path, valid | bad_files)
    objects = [element for element in elements if isinstance(element, dict)]
    assert sorted(map(json.dumps, records)) == sorted(
        map(json.dumps, objects * len(valid))
    )
    assert rejected == dict.fromkeys(invalid, "invalid_json") | dict.fromkeys(
        empty, "no_records"
    )

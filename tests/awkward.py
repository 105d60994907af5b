"""Small, skewed test datasets full of edge cases, with one hot key in a third of each table's rows.

All people, contact details and malformed files are synthetic.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

from cohortlake.sources.schemas import COLUMN_TYPES, PATIENT_COLUMNS, PATIENT_JSON_PATHS

IDS = [f"PT{n:02d}" for n in range(30)] + [None, "", "pt01", " PT02", "NULL", "unknown"]
SITES = [
    "North",
    "South, East",
    "Unknown",
    "unknown",
    None,
    "",
    " North",
    "Hôpital 𝔸",
    "N/A",
]
SEXES = ["M", "f", " Male\t", "\N{NO-BREAK SPACE}FEMALE", "other", None, "", "null"]
NAMES = [
    "Ana",
    "ana ",
    "Anna",
    "José",
    "Jose",
    'Bo "B"',
    "Li,Wu",
    "A\nB",
    "",
    None,
    "x" * 300,
]
NOTES = [
    None,
    "",
    "NULL",
    ' a,"b"\\ ',
    "one\r\ntwo\n",
    "#1",
    "再診 😀",
    '"',
    "long " * 3000,
]
BAD_DATES = [
    None,
    "",
    "pending",
    "2025-02-30",
    " 2024-01-01",
    "2024-1-5",
    "2024-01-01\n",
    "0000-01-01",
    "2024-01-01 24:00:00",
    "2024-01-01T10:00:00",
    "13/13/2024",
]
TESTS = (
    ["hba1c"] * 4
    + ["creatinine"] * 2
    + ["crp", "bilirubin", "HbA1c", " crp", "zinc", None, ""]
)
VALUES = [None, math.nan, -1.0, 0.0, 3.0, 4.0, 5.6, 7.0, 7.1, 14.0, 140.0]
UNITS = ["%", "mg/dL", " MG/L", "g/L", "g/dl", "mmol/L", None, ""]
CODES = [
    "E11.9",
    "E89",
    "E89.1",
    "e11",
    " E11",
    "A00",
    "B50",
    "C10.2",
    "D",
    "Ω1",
    "",
    None,
    "K55",
]
GENES = ["G1", "G1", "G1", "G2", "G3", "G4", "G5", "G6", "g1", " G2", None]
LABELS = [
    "Pathogenic",
    " likely pathogenic\t",
    "PATHOGENIC",
    "Benign",
    "Likely Benign",
    "uncertain significance",
    "?",
    None,
]
LOOKUPS = {
    "lab_ranges": [
        ("hba1c", "%", 4.0, 5.6, 3.0, 14.0),
        ("creatinine", "mg/dL", 4.0, 7.0, 0.0, 9.0),
        ("crp", " mg/L", 1.0, 7.0, 0.0, 90.0),
        ("bilirubin", None, 1.0, 7.0, 0.5, 7.0),
        ('never.`seen` "é"', "u", 1.0, 2.0, 0.0, 3.0),
    ],
    "icd_chapters": [
        (5, "E00 - E89", "Glands"),
        (1, "A00-B99", "Fevers"),
        (2, "B00-D49", "Growths"),
        (3, "K50-K93", "Fevers"),
        (4, "Z99-Z00", "Backwards"),
        (6, "Α0-Ω9", "Greek"),
    ],
    "gene_reference": [
        ("G1", "One", ["Lung", "Skin", "Lung", None], "chr1"),
        ("G2", "Two", [], "chr1"),
        ("G3", None, None, None),
        ("G4", "Four", ["Unknown", "Skin"], "chr2"),
        ("G9", "Nine", [None], "chr2"),
    ],
}


class _RecordFactory(random.Random):
    def patient_id(self, hot_key: str) -> str | None:
        return hot_key if self.random() < 1 / 3 else self.choice(IDS)

    def moment(self) -> datetime:
        # The base timestamp falls in New York's daylight saving time gap.
        days = self.choice([0, 0, 0, 1, 2, 3, 30, 31, 32, 33, 64, 365, 366, 500])
        return datetime(2024, 3, 10, 2, 30) + timedelta(days=days)

    def date_text(self, *formats: str) -> str | None:
        if self.random() < 0.15:
            return self.choice(BAD_DATES)
        return self.moment().strftime(
            self.choice(["%Y-%m-%d", "%Y-%m-%d %H:%M:%S", *formats])
        )

    def received_at(self) -> datetime | None:
        delay = timedelta(days=self.choice([0, 7]), microseconds=self.choice([0, 1]))
        return None if self.random() < 0.1 else self.moment() + delay

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def patient(self) -> dict:
        birth_dates = [
            "1900-01-01",
            "01/01/1900",
            "1960-05-06",
            "05/06/1960",
            "1960-05-06 10:00:00",
        ]
        birth_dates += [
            "2007-05-01",
            "2026-04-28",
            "2026-04-29",
            "1990-01-01",
            "pending",
            None,
        ]
        number = self.randrange(150)
        phones = [f"(000) {number:04d}", f"000{number:04d}", "999-9999", "12"]
        emails = [f" P{self.randrange(99)}@x.example", "none@x", "x", None]
        return {
            "patient_id": self.patient_id("PT01"),
            "first_name": self.choice(NAMES),
            "last_name": self.choice(NAMES),
            "date_of_birth": self.choice(birth_dates),
            "sex": self.choice(SEXES),
            "blood_group": self.choice(["A+", " a+", "O-", " ", "NA", None]),
            "admission_dt": self.date_text("%m/%d/%Y"),
            "discharge_dt": "9999-12-31" if number < 5 else self.date_text("%m/%d/%Y"),
            "contact_phone": self.choice(phones),
            "contact_email": self.choice(emails),
            "site": self.choice(SITES),
        }

    def csv_file(self) -> bytes:
        header = self.sample(PATIENT_COLUMNS, self.choice([11, 11, 11, 9]))
        header += self.choice([[], [], [], ["ward"], ["Sex", "source", "a.b"]])
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.choice(["\n", "\r\n"]))
        writer.writerow(header)
        records = [self.patient() for _ in range(self.choice([0, 3, 6, 20]))]
        for record in self.with_copies(records):
            cells = [record.get(name, self.choice("12")) for name in header]
            writer.writerow(
                self.choice([cells] * 6 + [cells[:4], [*cells, "extra"], []])
            )
        return buffer.getvalue().encode(
            self.choice(["utf-8", "utf-8-sig", "latin-1"]), "replace"
        )

    def nested_patient(self) -> dict:
        record: dict = {}
        for name, value in self.patient().items():
            *parents, key = PATIENT_JSON_PATHS[name].split(".")
            (record.setdefault(parents[0], {}) if parents else record)[key] = value
        edge_cases = [
            {"name": None},
            {"contact": "none"},
            {"gender": 1},
            {"PatientID": "PT99"},
        ]
        return record | self.choice([{}] * 8 + edge_cases)

    def supply(self) -> dict:
        record = {
            "medication_id": self.choice([f"RX{n}" for n in range(20)] + [None, 7]),
            "patient_id": self.patient_id("PT02"),
            "medication_name": self.choice(
                ["Zetol", " zetol", "zetol", "Ébrin", " ", None]
            ),
            "dose": self.choice(["5 mg", 5, 2.5, {"unit": "mg", "amount": 5}, ""]),
            "medication_date": self.date_text("%d-%m-%Y", "%d/%m/%Y"),
            "end_date": self.date_text("%d/%m/%Y"),
            "notes": self.choice(NOTES),
            "prn": self.choice([True, False, None]),
            "warnings": self.choice([[], ["a", "é"]]),
        }
        return {key: value for key, value in record.items() if self.random() < 0.95}

    def json_file(self, make_record) -> str:
        records = self.with_copies(
            [make_record() for _ in range(self.choice([0, 5, 10, 30]))]
        )
        elements = [
            *records,
            *self.sample([None, 7, "text", '{"a": 1}', [make_record()]], 2),
        ]
        self.shuffle(elements)
        text = json.dumps(
            self.choice([elements] * 5 + [make_record()]),
            indent=self.choice([None, 2]),
            ensure_ascii=self.random() < 0.5,
        )
        return self.choice([text] * 12 + [text[:-9], f"{text} x", "", "[]", "null"])

    def files(self, contents: list) -> list[dict]:
        suffixes = [".csv", ".log.json", "", "/.hidden"]
        return [
            {
                "file_no": 3 * n,
                "path": f"in/{n}{self.choice(suffixes)}",
                "content": content,
            }
            for n, content in enumerate(self.with_copies(contents))
        ]

    def lab_result(self) -> dict:
        return {
            "lab_id": self.choice([None, 1, 1, *self.sample(range(500), 4)]),
            "patient_ref": self.patient_id("PT03"),
            "test_name": self.choice(TESTS),
            "test_value": self.choice(
                [self.choice(VALUES), round(self.uniform(3, 9), 2)]
            ),
            "test_unit": self.choice(UNITS),
            "collection_date": self.date_text("%m/%d/%Y"),
            "site": self.choice(SITES + NOTES[:-1]),
            "received_at": self.received_at(),
        }

    def diagnosis(self) -> dict:
        return {
            "diagnosis_id": self.choice([None, "007", "DX1", "DX2", "DX3"]),
            "patient_id": self.patient_id("stranger"),
            "icd10_code": self.choice(CODES),
            "diagnosis_date": self.date_text("%d-%m-%Y", "%d/%m/%Y"),
            "severity": self.choice([None, 1, 5]),
            "site": self.choice(SITES),
            "notes": self.choice(NOTES),
        }

    def variant(self) -> dict:
        return {
            "variant_id": self.choice([None, *range(50)]),
            "patient_ref": self.patient_id("PT04"),
            "gene": self.choice(GENES),
            "chromosome": self.choice(["chr1", "chr1", "chr2", None]),
            "start_pos": self.choice([10, 10, 20, 30, None]),
            "ref_allele": "A",
            "alt_allele": self.choice(["T", "T", "ACGT" * 500]),
            "clinical_significance": self.choice(LABELS),
            "allele_frequency": self.choice(
                [None, math.nan, 0.7, 0.71, 0.8, 0.95, 1.5, -0.1]
            ),
            "read_depth": self.choice([None, 0, 100, 101, 150, 250]),
            "site": self.choice(SITES),
            "received_at": self.received_at(),
        }


def make_edge_case_sources(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case records for every source table."""
    factory = _RecordFactory(seed)

    def make_rows(make_record, count: int) -> list[dict]:
        return factory.with_copies([make_record() for _ in range(count)] + [{}])

    def make_json_files(make_record, count: int) -> list[dict]:
        return factory.files([factory.json_file(make_record) for _ in range(count)])

    return {
        "patients": make_rows(factory.patient, 90),
        "patient_csv_files": factory.files([factory.csv_file() for _ in range(15)]),
        "patient_json_files": make_json_files(factory.nested_patient, 15),
        "medication_files": make_json_files(factory.supply, 12),
        "lab_results": make_rows(factory.lab_result, 350),
        "diagnoses": make_rows(factory.diagnosis, 80),
        "variants": make_rows(factory.variant, 90),
        **{
            name: [dict(zip(COLUMN_TYPES[name], row)) for row in lookup]
            for name, lookup in LOOKUPS.items()
        },
    }

"""Shared SQL fragments for the DuckDB reference queries in each package's ``sql`` module.

The reference queries define each job's expected output as simply as possible, ignoring scale, and
the tests compare the jobs against them. They deliberately share no code with the Spark jobs.
"""

PATIENT_COLUMNS = (
    "patient_id first_name last_name date_of_birth sex blood_group admission_dt discharge_dt "
    "contact_phone contact_email site"
).split()
PATIENT_LIST = ", ".join(PATIENT_COLUMNS)

_PATIENT_PATHS = (
    "patientID name.given name.family birthDate gender bloodType encounter.admissionDate "
    "encounter.dischargeDate contact.phone contact.email encounter.facility"
).split()
_MEDICATION_KEYS = (
    "dose end_date medication_date medication_id medication_name notes patient_id prn route site "
    "warnings"
).split()

# Tokens treated as null when they match the entire cell.
MISSING_TOKENS = """(
    '', 'None', 'none', 'NULL', 'null', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""


def null_if_missing(text: str) -> str:
    """Return SQL that converts missing-value tokens to null."""
    return f"CASE WHEN {text} NOT IN {MISSING_TOKENS} THEN {text} END"


def stripped(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def label(text: str) -> str:
    """Return SQL that trims and lowercases a string."""
    return f"lower({stripped(text)})"


def number(value: str) -> str:
    """Return SQL that converts NaN to null."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def _parse_timestamp(text: str, *formats: str) -> str:
    """Return SQL that parses a timestamp, accepting only text that round-trips in its format."""
    cases = " ".join(
        f"WHEN strftime(try_strptime({text}, '{fmt}'), '{fmt}') = {text} "
        f"AND year(try_strptime({text}, '{fmt}')) > 0 THEN try_strptime({text}, '{fmt}')"
        for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", *formats)
    )
    return f"(CASE {cases} END)"


def month_first(text: str) -> str:
    """Return SQL that parses an ISO or month-first string as a timestamp."""
    return _parse_timestamp(text, "%m/%d/%Y")


def day_first(text: str) -> str:
    """Return SQL that parses an ISO or day-first string as a timestamp."""
    return _parse_timestamp(text, "%d-%m-%Y", "%d/%m/%Y")


def age(birth_date: str) -> str:
    """Return SQL for the age on the reporting date, in completed 365-day years."""
    return f"floor((DATE '2026-04-28' - {birth_date}::DATE) / 365)::INT"


def age_group(years: str) -> str:
    """Return SQL that maps an age to its age group, or null if it is out of range."""
    return f"""CASE WHEN {years} < 1 THEN NULL WHEN {years} <= 18 THEN '0-18'
        WHEN {years} <= 30 THEN '19-30' WHEN {years} <= 45 THEN '31-45'
        WHEN {years} <= 60 THEN '46-60' WHEN {years} <= 100 THEN '60+' END"""


def chapter(code: str) -> str:
    """Return SQL for the first listed ICD chapter whose range contains the code, or 'Unknown'."""
    start, end = (stripped(f"split_part(code_range, '-', {part})") for part in (1, 2))
    return f"""coalesce((SELECT arg_min(c.chapter_name, line_no) FROM icd_chapters c
        WHERE {code} BETWEEN {start} AND {end}), 'Unknown')"""


def json_records(table: str) -> str:
    """Return a subquery that explodes JSON files into ``file_no``, ``record_no`` and ``record``."""
    return f"""(
    SELECT file_no, row_number() OVER (PARTITION BY file_no ORDER BY place) AS record_no, record
    FROM (SELECT file_no, unnest(elements) AS record, generate_subscripts(elements, 1) AS place
          FROM (SELECT file_no,
                       CASE WHEN NOT json_valid(content) THEN NULL
                            WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]')
                            ELSE [content::JSON] END AS elements
                FROM {table}))
    WHERE json_type(record) = 'OBJECT')"""


def _json_table(table: str, names: list[str], paths: list[str]) -> str:
    fields = [
        f"nullif(record ->> '$.{path}', '') AS {name}"
        for name, path in zip(names, paths)
    ]
    return (
        f"(SELECT file_no, record_no, {', '.join(fields)} FROM {json_records(table)})"
    )


MEDICATIONS = _json_table("medication_files", _MEDICATION_KEYS, _MEDICATION_KEYS)
JSON_PATIENTS_AS_WRITTEN = _json_table(
    "patient_json_files", PATIENT_COLUMNS, _PATIENT_PATHS
)
JSON_PATIENTS = f"""(
    SELECT file_no, record_no, {", ".join(f"{null_if_missing(c)} AS {c}" for c in PATIENT_COLUMNS)}
    FROM {JSON_PATIENTS_AS_WRITTEN})"""

CSV_TEXTS = """(
    SELECT file_no, path, (try(decode(content)) IS NULL)::BIGINT AS encoding_fixed,
           coalesce(regexp_replace(try(decode(content)), '^' || chr(65279), ''),
                    array_to_string(list_transform(regexp_extract_all(hex(content), '..'),
                                                   lambda byte: chr(('0x' || byte)::INT)), ''))
               AS text
    FROM patient_csv_files)"""

_CELL = r'(?:"(?:[^"]|"")*"|[^,\r\n]*)'
_CSV_LINES = f"""(
    SELECT file_no, generate_subscripts(lines, 1) - 1 AS record_no,
           list_transform(
               regexp_extract_all(',' || unnest(lines), ',({_CELL})', 1),
               lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM (SELECT file_no, list_filter(regexp_extract_all(text, '{_CELL}(?:,{_CELL})*'),
                                      lambda line: line <> '') AS lines
          FROM {CSV_TEXTS}))"""
CSV_RECORDS = f"""(
    SELECT file_no, r.record_no, h.cells AS header,
           list_transform(list_resize(r.cells, len(h.cells)),
                          lambda cell: {null_if_missing("cell")}) AS cells
    FROM {_CSV_LINES} r JOIN {_CSV_LINES} h USING (file_no)
    WHERE h.record_no = 0 AND r.record_no > 0)"""
CSV_HEADERS = f"(SELECT file_no, cells AS header FROM {_CSV_LINES} WHERE record_no = 0)"
PATIENT_CELLS = ", ".join(
    f"cells[list_position(header, '{c}')] AS {c}" for c in PATIENT_COLUMNS
)
CSV_PATIENTS = f"(SELECT file_no, record_no, {PATIENT_CELLS} FROM {CSV_RECORDS})"

DATASET = r"regexp_replace(string_split(path, '/')[-1], '^(\.*[^.].*)\.[^.]*$', '\1')"
DELIVERED_FILES = """(
    SELECT 'patient_csv_files' AS source, file_no, path, content FROM patient_csv_files
    UNION ALL SELECT 'patient_json_files', file_no, path, encode(content) FROM patient_json_files
    UNION ALL SELECT 'medication_files', file_no, path, encode(content) FROM medication_files)"""

SEX = f"""CASE WHEN {label("sex")} IN ('m', 'male') THEN 'M'
               WHEN {label("sex")} IN ('f', 'female') THEN 'F' END"""
PATIENT_ATTRIBUTES = f"""(
    SELECT patient_id, arg_min({SEX}, row_seq) AS sex, arg_max(site, row_seq) AS site,
           arg_min({month_first("date_of_birth")}::DATE, row_seq) AS born
    FROM patients WHERE patient_id IS NOT NULL GROUP BY patient_id)"""
IS_REGISTERED = "IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)"

LABS = f"""(
    SELECT * REPLACE ({number("test_value")} AS test_value),
           {month_first("collection_date")} AS collected_at
    FROM lab_results)"""
DATED_LABS = f"""(
    SELECT * FROM {LABS}
    WHERE patient_ref IS NOT NULL AND isfinite(test_value) AND collected_at IS NOT NULL)"""
IS_ELEVATED = (
    "lower(test_name) = 'hba1c' AND test_value > 7.0 AND NOT isnan(test_value)"
)
IS_CRITICAL = "test_value NOT BETWEEN critical_low AND critical_high"

IS_PATHOGENIC = (
    f"{label('clinical_significance')} IN ('pathogenic', 'likely pathogenic')"
)
IS_CONFIDENT = (
    f"{IS_PATHOGENIC} AND {number('allele_frequency')} > 0.7 AND read_depth > 100"
)
CONFIDENT_VARIANTS = f"(SELECT DISTINCT * FROM variants WHERE {IS_CONFIDENT})"
DISTINCT_VARIANTS = f"""(
    SELECT DISTINCT * REPLACE ({number("allele_frequency")} AS allele_frequency) FROM variants)"""

"""DuckDB reference queries that define the expected output of each ingestion job."""

from cohortlake import sql

PATIENT_JSON_TO_CSV = f"SELECT * FROM {sql.JSON_PATIENTS_AS_WRITTEN}"

MEDICATIONS_JSON_TO_CSV = f"SELECT * FROM {sql.MEDICATIONS}"

PARQUET_CSV_EXPORT = f"""
SELECT row_seq, lab_id, nullif(patient_ref, '') AS patient_ref, nullif(test_name, '') AS test_name,
       {sql.number("test_value")} AS test_value, nullif(test_unit, '') AS test_unit,
       nullif(collection_date, '') AS collection_date, nullif(site, '') AS site, received_at
FROM lab_results
"""

CSV_ENCODING_FALLBACK = f"SELECT * FROM {sql.CSV_TEXTS}"

_FIRST_HEADER = f"(SELECT arg_min(header, file_no) FROM {sql.CSV_HEADERS})"

CSV_SCHEMA_CHECK = f"""
SELECT file_no, row_number() OVER (ORDER BY file_no) AS file_position,
       CASE WHEN header = base THEN 'same'
            WHEN list_sort(header) = list_sort(base) THEN 'reordered'
            ELSE 'mismatch' END AS status,
       list_sort(list_filter(base, lambda name: name NOT IN header)) AS missing_columns,
       list_sort(list_filter(header, lambda name: name NOT IN base)) AS extra_columns
FROM (SELECT *, {_FIRST_HEADER} AS base FROM {sql.CSV_HEADERS})
"""

CSV_MERGE_TO_PARQUET = f"""
SELECT file_no, record_no, {sql.PATIENT_CELLS}
FROM {sql.CSV_RECORDS} WHERE list_sort(header) = list_sort({_FIRST_HEADER})
"""

JSON_KEY_INVENTORY = f"""
WITH records AS {sql.json_records("medication_files")},
kinds AS (
    SELECT key AS key_name,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('ARRAY', 'BOOLEAN', 'NULL', 'OBJECT') THEN lower(type)
                ELSE 'number' END AS kind
    FROM records, json_each(record))
SELECT key_name, (row_number() OVER (ORDER BY key_name))::INT AS position,
       count(*) AS record_count, (SELECT count(*) FROM records) - count(*) AS absent_count,
       list_sort(list(DISTINCT kind)) AS value_kinds
FROM kinds GROUP BY key_name
"""

RAW_ZONE_ARCHIVE = f"""
SELECT source, file_no, path, octet_length(content) AS byte_count, content
FROM {sql.DELIVERED_FILES}
"""

NORMALIZE_DATES = f"""
SELECT * REPLACE (strftime({sql.day_first("diagnosis_date")}, '%Y-%m-%d') AS diagnosis_date)
FROM diagnoses
"""

"""DuckDB SQL reference queries for the data quality jobs."""

from cohortlake import sql
from cohortlake.sources.schemas import COLUMN_TYPES, TABULAR_SOURCES


def _column_profile(table: str, name: str, dtype: str) -> str:
    value = sql.number(name) if dtype == "double" else name
    is_token = f"{name} IN {sql.MISSING_TOKENS}" if dtype == "string" else "false"
    return f"""
    SELECT '{table}' AS dataset, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({value}) AS null_count, count(*) FILTER ({is_token}) AS token_count
    FROM {table}"""


NULL_CELL_PROFILE = " UNION ALL ".join(
    _column_profile(table, name, dtype)
    for table in TABULAR_SOURCES
    for name, dtype in COLUMN_TYPES[table].items()
)


def _table_quality(table: str) -> str:
    cleaners = {"string": sql.null_if_missing, "double": sql.number}
    types = {
        name: dtype for name, dtype in COLUMN_TYPES[table].items() if name != "row_seq"
    }
    cleaned = [
        f"{cleaners.get(dtype, str)(name)} AS {name}" for name, dtype in types.items()
    ]
    return f"""
    SELECT '{table}' AS dataset, (SELECT count(*) FROM {table}) AS rows_in,
           count(*) AS distinct_rows, (SELECT count(*) FROM {table}) - count(*) AS repeated_rows,
           {" + ".join(f"count(*) - count({name})" for name in types)} AS missing_cells
    FROM (SELECT DISTINCT {", ".join(cleaned)} FROM {table})"""


SOURCE_QUALITY_REPORT = " UNION ALL ".join(map(_table_quality, TABULAR_SOURCES))

ANOMALY_COUNTS = f"""
SELECT (SELECT count(*) FROM patients
        WHERE {sql.age(sql.month_first("date_of_birth"))} NOT BETWEEN 0 AND 120) AS invalid_age,
       (SELECT count(*) FROM lab_results WHERE test_value < 0) AS negative_lab_values
"""

FILE_CHECKSUMS = f"""
SELECT source, file_no, {sql.DATASET} AS dataset, octet_length(content) AS byte_count,
       md5(content) AS checksum,
       nullif(min(file_no) OVER (PARTITION BY source, md5(content)), file_no) AS duplicate_of
FROM {sql.DELIVERED_FILES}
"""

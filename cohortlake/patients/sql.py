"""DuckDB reference queries that define the expected output of each patient job."""

from cohortlake import sql

_RECORDS = f"""(
    SELECT 'csv' AS source, * FROM {sql.CSV_RECORDS}
    UNION ALL
    SELECT 'json', file_no, record_no, {sql.PATIENT_COLUMNS}, [{sql.PATIENT_LIST}]
    FROM {sql.JSON_PATIENTS})"""

_FILES = f"""(
    SELECT 'csv' AS source, file_no, {sql.DATASET} AS dataset, encoding_fixed FROM {sql.CSV_TEXTS}
    UNION ALL SELECT 'json', file_no, {sql.DATASET}, 0 FROM patient_json_files)"""

_DISTINCT_RECORDS = f"""(
    SELECT source, file_no, header, cells, min(record_no) AS record_no, count(*) AS copies
    FROM {_RECORDS} GROUP BY ALL)"""

PATIENT_MASTER = f"""
SELECT source, file_no, record_no, dataset, {sql.PATIENT_CELLS}
FROM (SELECT * REPLACE (list_transform(cells, lambda cell: coalesce(cell, 'unknown')) AS cells)
      FROM {_DISTINCT_RECORDS})
JOIN {_FILES} USING (source, file_no)
"""

# The quality report without its timestamp, which differs from run to run.
QUALITY_COUNTS = f"""
SELECT source, file_no, dataset, coalesce(sum(copies), 0)::BIGINT AS rows_in,
       count(copies) AS rows_out, coalesce(sum(copies - 1), 0)::BIGINT AS duplicates_removed,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS nulls_handled, encoding_fixed
FROM {_FILES} LEFT JOIN {_DISTINCT_RECORDS} USING (source, file_no)
GROUP BY source, file_no, dataset, encoding_fixed
"""

_FILLED = [
    f"coalesce({sql.null_if_missing(c)}, 'unknown') AS {c}" for c in sql.PATIENT_COLUMNS
]

CLEANED_REGISTRY = f"""
SELECT row_seq, {", ".join(_FILLED)}
FROM (SELECT * FROM patients
      QUALIFY row_seq = min(row_seq) OVER (
          PARTITION BY {", ".join(map(sql.null_if_missing, sql.PATIENT_COLUMNS))}))
"""


def _reconcile_sex_sql(table: str) -> str:
    return f"""(
    SELECT * RENAME (sex AS raw_sex),
           CASE WHEN patient_id IS NOT NULL
                THEN arg_min({sql.SEX}, row_seq) OVER (PARTITION BY patient_id) END AS first_sex
    FROM {table})"""


def _summary_sql(table: str) -> str:
    return f"""
    WITH people AS MATERIALIZED (
        SELECT *, {sql.age(sql.month_first("date_of_birth"))} AS age FROM {_reconcile_sex_sql(table)})
    SELECT category, sum(n)::BIGINT AS count, type
    FROM (SELECT {sql.age_group("age")} AS category, 1 AS n, 'age_group' AS type FROM people
          UNION ALL SELECT unnest(['0-18', '19-30', '31-45', '46-60', '60+']), 0, 'age_group'
          UNION ALL SELECT coalesce(first_sex, 'Unknown'), 1, 'gender' FROM people
          UNION ALL SELECT coalesce(site, 'Unknown'), 1, 'site' FROM people)
    GROUP BY category, type"""


PATIENT_SUMMARY = _summary_sql("patients")

SITE_FILES_TO_SUMMARY = _summary_sql(f"""(
    SELECT *, row_number() OVER (ORDER BY source, file_no, record_no) AS row_seq
    FROM ({PATIENT_MASTER}))""")

RECONCILE_GENDER = f"""
SELECT row_seq, patient_id, raw_sex, first_sex AS sex FROM {_reconcile_sex_sql("patients")}
"""

_PERSONAL_FIELDS = [
    c for c in sql.PATIENT_COLUMNS[1:] if c not in ("admission_dt", "discharge_dt")
]

PATIENT_MASTER_UPSERT = f"""
WITH start AS (
    SELECT * FROM patients
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY row_seq DESC) = 1),
versions AS (
    SELECT [0, 0, 0] AS place, {sql.PATIENT_LIST} FROM start
    UNION ALL SELECT [1, file_no, record_no], {sql.PATIENT_LIST} FROM {sql.CSV_PATIENTS}
    UNION ALL SELECT [2, file_no, record_no], {sql.PATIENT_LIST} FROM {sql.JSON_PATIENTS}),
merged AS (
    SELECT patient_id, {", ".join(f"arg_max({c}, place) AS {c}" for c in _PERSONAL_FIELDS)}
    FROM versions WHERE patient_id IS NOT NULL GROUP BY patient_id)
SELECT m.*,
       CASE WHEN s.patient_id IS NULL THEN 'inserted'
            WHEN {" OR ".join(f"m.{c} IS DISTINCT FROM s.{c}" for c in _PERSONAL_FIELDS)} THEN 'updated'
            ELSE 'unchanged' END AS change
FROM merged m LEFT JOIN start s ON m.patient_id = s.patient_id
"""

PATIENT_FIELD_CONFLICTS = f"""
WITH pooled AS MATERIALIZED (
    SELECT 1 AS source, {sql.PATIENT_LIST} FROM {sql.CSV_PATIENTS}
    UNION ALL SELECT 2, {sql.PATIENT_LIST} FROM {sql.JSON_PATIENTS}
    UNION ALL SELECT 3, {", ".join(map(sql.null_if_missing, sql.PATIENT_COLUMNS))} FROM patients),
fields AS (
    SELECT source, patient_id, 'sex' AS field, {sql.SEX} AS value FROM pooled
    UNION ALL SELECT source, patient_id, 'blood_group', upper({sql.stripped("blood_group")})
              FROM pooled
    UNION ALL SELECT source, patient_id, 'date_of_birth',
                     strftime({sql.month_first("date_of_birth")}, '%Y-%m-%d') FROM pooled)
SELECT patient_id, field, list_sort(list(DISTINCT value)) AS conflicting_values,
       count(DISTINCT source)::INT AS source_count
FROM fields WHERE patient_id IS NOT NULL AND value <> ''
GROUP BY ALL HAVING count(DISTINCT value) > 1
"""

# DuckDB computes edit distance on bytes, so each pair's characters are first mapped to single bytes.
DUPLICATE_PATIENT_CANDIDATES = f"""
WITH named AS (
    SELECT DISTINCT patient_id, {sql.month_first("date_of_birth")}::DATE AS born,
           regexp_extract_all({sql.label("first_name")} || ' ' || {sql.label("last_name")},
                              '(?s).') AS name
    FROM patients),
pairs AS (
    SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b, a.name AS one,
           b.name AS other, list_sort(list_distinct(a.name || b.name)) AS alphabet
    FROM named a JOIN named b ON a.born = b.born AND a.patient_id < b.patient_id
    WHERE a.born <> DATE '1900-01-01' AND a.name IS NOT NULL AND b.name IS NOT NULL)
SELECT patient_id_a, patient_id_b,
       min(levenshtein(
           array_to_string([chr(list_position(alphabet, c)) FOR c IN one], ''),
           array_to_string([chr(list_position(alphabet, c)) FOR c IN other], '')))::INT AS distance
FROM pairs GROUP BY ALL HAVING distance <= 2
"""

PATIENT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE held AS (
    SELECT patient_id, {sql.label("contact_email")} AS contact FROM patients
    WHERE patient_id IS NOT NULL AND contains(contact_email, '@')
    UNION
    SELECT patient_id, regexp_replace(contact_phone, '[^0-9]', '', 'g') AS contact FROM patients
    WHERE patient_id IS NOT NULL AND length(contact) >= 7),
personal AS (SELECT * FROM held QUALIFY count(*) OVER (PARTITION BY contact) <= 10),
links AS MATERIALIZED (
    SELECT a.patient_id AS one, b.patient_id AS other
    FROM personal a JOIN personal b USING (contact)),
reach AS (
    SELECT patient_id, patient_id AS reached FROM patients WHERE patient_id IS NOT NULL
    UNION SELECT patient_id, other FROM reach JOIN links ON reached = one)
SELECT patient_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
"""

_STAYS = f"""(
    SELECT patient_id, {sql.month_first("admission_dt")}::DATE AS admitted,
           {sql.month_first("discharge_dt")}::DATE AS discharged,
           arg_min(coalesce(site, 'Unknown'), row_seq) AS site
    FROM patients WHERE patient_id IS NOT NULL AND admitted <= discharged GROUP BY ALL)"""

SITE_STAYS_AND_READMISSIONS = f"""
WITH stays AS {_STAYS},
outcomes AS (
    SELECT site, discharged - admitted AS nights,
           EXISTS (SELECT 1 FROM stays later WHERE later.patient_id = s.patient_id
                   AND later.admitted - s.discharged BETWEEN 1 AND 30) AS readmitted
    FROM stays s)
SELECT site, count(*) AS stay_count, avg(nights) AS mean_nights, median(nights) AS median_nights,
       count(*) FILTER (readmitted) AS readmitted_count, avg(readmitted::INT) AS readmission_rate
FROM outcomes GROUP BY site
"""

SITE_DAILY_CENSUS = f"""
WITH closed AS {_STAYS},
unfinished AS (
    SELECT patient_id, {sql.month_first("admission_dt")}::DATE AS admitted,
           NULL::DATE AS discharged, arg_min(coalesce(site, 'Unknown'), row_seq) AS site
    FROM patients WHERE patient_id IS NOT NULL AND {sql.month_first("discharge_dt")} IS NULL
    GROUP BY ALL),
stays AS (FROM closed UNION ALL FROM unfinished ANTI JOIN closed USING (patient_id, admitted)),
days AS (
    SELECT site, opened + unnest(range(DATE '2026-04-28' - opened + 1))::INT AS day
    FROM (SELECT site, min(admitted) AS opened FROM stays GROUP BY site))
SELECT d.site, day, count(*) FILTER (admitted = day) AS admissions,
       count(*) FILTER (discharged = day) AS discharges,
       count(admitted) FILTER (discharged IS DISTINCT FROM day) AS occupied_beds
FROM days d
LEFT JOIN stays s ON s.site = d.site AND day BETWEEN admitted AND coalesce(discharged, 'infinity')
GROUP BY ALL
"""

ENCOUNTER_LABS = f"""
SELECT patient_id, admitted, discharged, count(row_seq) AS lab_count,
       count(DISTINCT test_name) AS test_count,
       count(*) FILTER ({sql.IS_CRITICAL}) AS critical_count
FROM {_STAYS}
LEFT JOIN {sql.LABS}
    ON patient_ref = patient_id AND collected_at::DATE BETWEEN admitted AND discharged
LEFT JOIN lab_ranges USING (test_name)
GROUP BY ALL
"""
